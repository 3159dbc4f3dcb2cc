WITH busiest AS (
    SELECT center AS center_id, count(*) AS doc_count
    FROM activity_log
    WHERE log_date = DATE '2024-01-15'
      AND action = 'create' AND menu IN ('report', 'album', 'notice') AND center IS NOT NULL
    GROUP BY center
    ORDER BY doc_count DESC, center
    LIMIT 50000
)
SELECT a.center_id, a.id, a.user_id
FROM centers_admin a JOIN busiest USING (center_id) JOIN centers_center c ON c.id = a.center_id
