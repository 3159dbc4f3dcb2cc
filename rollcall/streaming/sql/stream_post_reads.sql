WITH events AS (SELECT DISTINCT * FROM activity_log WHERE post_id IS NOT NULL AND ts IS NOT NULL)
SELECT p.event_id, p.post_id, p.center AS center_id, p.ts AS posted_ts, count(r.event_id) AS read_count,
    min(r.ts) AS first_read_ts
FROM events p
LEFT JOIN (SELECT * FROM events WHERE action = 'read') r
  ON r.post_id = p.post_id AND r.ts BETWEEN p.ts AND p.ts + INTERVAL 24 HOUR
WHERE p.action = 'create' AND p.menu IN ('report', 'album', 'notice') AND p.center IS NOT NULL
GROUP BY ALL
