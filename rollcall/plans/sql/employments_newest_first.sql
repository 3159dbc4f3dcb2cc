SELECT row_number() OVER (ORDER BY id DESC) AS position, *
FROM employments_employment
WHERE teacher_id IS NOT NULL
