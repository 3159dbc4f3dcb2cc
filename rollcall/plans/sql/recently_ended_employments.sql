SELECT * FROM employments_employment WHERE is_approved = false AND date_left >= TIMESTAMP '2023-12-01'
