WITH posts AS (
    SELECT * FROM activity_log
    WHERE action = 'create' AND menu IN ('report', 'album', 'notice') AND center IS NOT NULL
),
matched AS (
    SELECT e.id AS employment_id, e.user_id, e.center_id, e.date_left, p.ts
    FROM posts p
    JOIN employments_employment e ON e.user_id = p.user_id AND e.center_id = p.center AND e.date_approved <= p.ts
    WHERE NOT EXISTS (SELECT 1 FROM centers_admin a WHERE a.user_id = p.user_id AND a.center_id = p.center)
    QUALIFY row_number() OVER (PARTITION BY p.event_id ORDER BY e.date_approved DESC, e.id DESC) = 1
)
SELECT employment_id, user_id, center_id, date_left, count(*) AS posts, max(ts) AS last_post_ts
FROM matched WHERE date_left < ts GROUP BY ALL
