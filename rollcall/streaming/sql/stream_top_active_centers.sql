WITH posts AS (
    SELECT * FROM activity_log
    WHERE action = 'create' AND menu IN ('report', 'album', 'notice') AND center IS NOT NULL
)
SELECT log_date, center AS center_id, count(*) AS doc_count,
    (row_number() OVER (PARTITION BY log_date ORDER BY count(*) DESC, center))::INTEGER AS position
FROM posts GROUP BY log_date, center
QUALIFY position <= 20
