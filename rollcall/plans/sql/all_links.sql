WITH links AS (
    SELECT user_id, center_id, 'admin' AS role, 1 AS tier, row_number() OVER (ORDER BY id) AS place
    FROM centers_admin
    UNION ALL
    SELECT user_id, center_id, 'teacher', 2, row_number() OVER (ORDER BY id DESC)
    FROM employments_employment
    UNION ALL
    SELECT c.user_id, e.center_id, 'parent', 3, row_number() OVER (ORDER BY c.id, e.id)
    FROM enrollments_enrollment e JOIN families_child c ON c.id = e.child_id
)
SELECT user_id, center_id, role FROM links WHERE user_id IS NOT NULL
