SELECT * FROM employments_employment
WHERE teacher_id IS NOT NULL AND user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY id DESC) = 1
