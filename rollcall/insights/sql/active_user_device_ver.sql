WITH busiest AS (
    SELECT center AS center_id, count(*) AS doc_count
    FROM activity_log
    WHERE log_date = DATE '2024-01-15'
      AND action = 'create' AND menu IN ('report', 'album', 'notice') AND center IS NOT NULL
    GROUP BY center
    ORDER BY doc_count DESC, center
    LIMIT 50000
),
considered AS (
    SELECT u.id AS user_id, u.type,
        EXISTS (SELECT 1 FROM centers_admin a JOIN busiest USING (center_id)
                JOIN centers_center c ON c.id = a.center_id WHERE a.user_id = u.id) AS as_admin,
        EXISTS (SELECT 1 FROM employments_employment e
                WHERE e.user_id = u.id AND e.date_approved IS NOT NULL) AS as_teacher,
        EXISTS (SELECT 1 FROM families_child c JOIN enrollments_enrollment e ON e.child_id = c.id
                WHERE c.user_id = u.id AND e.date_approved IS NOT NULL) AS as_parent
    FROM users_user u
    WHERE u.alpha2 IS NOT NULL AND u.last_login >= TIMESTAMP '2023-12-01'
),
roster AS (SELECT * FROM considered WHERE as_admin OR as_teacher OR as_parent),
versions AS (
    SELECT CASE WHEN push_type = 'apns' THEN 'ios' ELSE 'android' END AS platform, os AS version,
        count(*) AS devices, count(DISTINCT user_id) AS users
    FROM push_device JOIN roster USING (user_id)
    WHERE push_type IS NOT NULL AND os IS NOT NULL GROUP BY ALL
)
SELECT *, devices / sum(devices) OVER (PARTITION BY platform) AS platform_share FROM versions
