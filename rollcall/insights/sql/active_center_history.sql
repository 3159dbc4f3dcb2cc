WITH centers AS (
    SELECT *, CASE WHEN country = 'KR' THEN kind ELSE 'not_kr' END AS label
    FROM (SELECT *, list_min([address.alpha2 FOR address IN addresses]) AS country FROM centers_center)
),
posts AS (
    SELECT * FROM activity_log
    WHERE action = 'create' AND menu IN ('report', 'album', 'notice') AND center IS NOT NULL
),
busiest AS (
    SELECT log_date, center FROM posts GROUP BY log_date, center
    QUALIFY row_number() OVER (PARTITION BY log_date ORDER BY count(*) DESC, center) <= 50000
)
SELECT log_date,
    count(*) FILTER (label = 'daycare') AS daycare,
    count(*) FILTER (label = 'kinder') AS kinder,
    count(*) FILTER (label = 'academy') AS academy,
    count(*) FILTER (label NOT IN ('daycare', 'kinder', 'academy', 'not_kr')) AS other_kinds,
    count(*) FILTER (label = 'not_kr') AS not_kr
FROM (SELECT DISTINCT log_date FROM activity_log)
LEFT JOIN busiest USING (log_date)
LEFT JOIN centers ON id = center
GROUP BY log_date
