SELECT * FROM employments_employment WHERE date_approved IS NOT NULL
