WITH posts AS (
    SELECT * FROM activity_log
    WHERE action = 'create' AND menu IN ('report', 'album', 'notice') AND center IS NOT NULL
)
SELECT 'center_posts-2024.01.15' AS _index, center AS _id,
    json_object('center_id', center, 'doc_count', count(*))::VARCHAR AS _source
FROM posts WHERE log_date = DATE '2024-01-15' GROUP BY center
