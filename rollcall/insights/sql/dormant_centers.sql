WITH posts AS (
    SELECT * FROM activity_log
    WHERE action = 'create' AND menu IN ('report', 'album', 'notice') AND center IS NOT NULL
),
contacts AS (
    SELECT a.center_id, count(DISTINCT u.id) AS admins, max(u.last_login) AS last_admin_login
    FROM centers_admin a JOIN users_user u ON u.id = a.user_id GROUP BY a.center_id
)
SELECT c.id AS center_id, c.kind, c.status,
    (SELECT max(log_date) FROM posts WHERE center = c.id AND log_date < DATE '2023-12-01') AS last_post_date,
    coalesce(k.admins, 0) AS admins, k.last_admin_login
FROM centers_center c LEFT JOIN contacts k ON k.center_id = c.id
WHERE c.created < TIMESTAMP '2023-12-01' AND NOT EXISTS (
    SELECT 1 FROM posts WHERE center = c.id AND log_date BETWEEN DATE '2023-12-01' AND DATE '2024-01-15'
)
