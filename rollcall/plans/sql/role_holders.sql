WITH busiest AS (
    SELECT center AS center_id, count(*) AS doc_count
    FROM activity_log
    WHERE log_date = DATE '2024-01-15'
      AND action = 'create' AND menu IN ('report', 'album', 'notice') AND center IS NOT NULL
    GROUP BY center
    ORDER BY doc_count DESC, center
    LIMIT 50000
),
held (user_id, role) AS (
    SELECT a.user_id, 'admin'
    FROM centers_admin a JOIN busiest USING (center_id) JOIN centers_center c ON c.id = a.center_id
    UNION
    SELECT user_id, 'teacher' FROM employments_employment WHERE date_approved IS NOT NULL
    UNION
    SELECT c.user_id, 'parent'
    FROM families_child c JOIN enrollments_enrollment e ON e.child_id = c.id WHERE e.date_approved IS NOT NULL
)
SELECT user_id, bool_or(role = 'admin') AS as_admin, bool_or(role = 'teacher') AS as_teacher,
    bool_or(role = 'parent') AS as_parent
FROM held WHERE user_id IS NOT NULL GROUP BY user_id
