WITH centers AS (
    SELECT *, CASE WHEN country = 'KR' THEN kind ELSE 'not_kr' END AS label
    FROM (SELECT *, list_min([address.alpha2 FOR address IN addresses]) AS country FROM centers_center)
),
busiest AS (
    SELECT center AS center_id, count(*) AS doc_count
    FROM activity_log
    WHERE log_date = DATE '2024-01-15'
      AND action = 'create' AND menu IN ('report', 'album', 'notice') AND center IS NOT NULL
    GROUP BY center
    ORDER BY doc_count DESC, center
    LIMIT 50000
)
SELECT count(*) AS center_count FROM centers JOIN busiest ON center_id = id WHERE country IS DISTINCT FROM 'KR'
