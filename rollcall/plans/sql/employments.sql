SELECT * FROM employments_employment WHERE teacher_id IS NOT NULL
