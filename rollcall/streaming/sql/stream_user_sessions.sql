WITH marked AS (
    SELECT user_id, ts, action, ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE AS begins
    FROM (SELECT DISTINCT * FROM activity_log WHERE user_id IS NOT NULL AND ts IS NOT NULL)
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS event_count,
    count(*) FILTER (action = 'create') AS creates
FROM (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM marked)
GROUP BY user_id, visit
