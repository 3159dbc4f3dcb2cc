WITH posts AS (
    SELECT * FROM activity_log
    WHERE action = 'create' AND menu IN ('report', 'album', 'notice') AND center IS NOT NULL
)
SELECT ts::DATE AS event_date, count(DISTINCT event_id) AS posts,
    count(DISTINCT event_id) FILTER (log_date > ts::DATE) AS late_posts,
    max(log_date - ts::DATE)::INTEGER AS max_delay_days, count(DISTINCT center) AS centers,
    centers - count(DISTINCT center) FILTER (log_date <= ts::DATE) AS late_centers
FROM posts WHERE ts IS NOT NULL GROUP BY event_date
