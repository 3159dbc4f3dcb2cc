WITH posts AS (
    SELECT * FROM activity_log
    WHERE action = 'create' AND menu IN ('report', 'album', 'notice') AND center IS NOT NULL
)
SELECT center AS center_id, ts AS last_post_ts, lead(ts) OVER (PARTITION BY center ORDER BY ts) AS resumed_ts
FROM (SELECT DISTINCT center, ts FROM posts WHERE ts IS NOT NULL)
QUALIFY coalesce(resumed_ts, TIMESTAMP '2024-02-01') > ts + INTERVAL 168 HOUR
