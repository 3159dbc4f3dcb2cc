WITH posts AS (
    SELECT * FROM activity_log
    WHERE action = 'create' AND menu IN ('report', 'album', 'notice') AND center IS NOT NULL
)
SELECT strftime(log_date, 'center_posts-%Y.%m.%d') AS index_name, center AS center_id, count(*) AS doc_count
FROM posts
WHERE log_date = DATE '2024-01-15' OR (log_date = DATE '2024-01-16' AND menu = 'notice')
GROUP BY ALL
