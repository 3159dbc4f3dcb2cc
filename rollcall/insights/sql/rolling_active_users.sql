WITH seen AS (
    SELECT DISTINCT l.log_date, u.type, u.id
    FROM activity_log l JOIN users_user u ON u.id = l.user_id WHERE u.type IS NOT NULL
)
SELECT d.log_date, d.type,
    count(DISTINCT s.id) FILTER (s.log_date = d.log_date) AS users_1d,
    count(DISTINCT s.id) FILTER (s.log_date >= d.log_date - 6) AS users_7d,
    count(DISTINCT s.id) AS users_30d
FROM (SELECT DISTINCT log_date, type FROM seen) d
JOIN seen s ON s.type = d.type AND s.log_date BETWEEN d.log_date - 29 AND d.log_date
GROUP BY d.log_date, d.type
