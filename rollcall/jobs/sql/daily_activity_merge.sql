WITH posts AS (
    SELECT * FROM activity_log
    WHERE action = 'create' AND menu IN ('report', 'album', 'notice') AND center IS NOT NULL
)
SELECT center AS center_id, ts::DATE AS event_date, count(DISTINCT event_id) AS posts,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM posts WHERE ts IS NOT NULL GROUP BY ALL
