WITH placed AS (
    SELECT menu, action, time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM (SELECT DISTINCT * FROM activity_log WHERE ts IS NOT NULL AND menu IS NOT NULL)
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, menu, count(*) AS event_count,
    count(*) FILTER (action = 'create') AS creates
FROM placed GROUP BY window_start, menu
