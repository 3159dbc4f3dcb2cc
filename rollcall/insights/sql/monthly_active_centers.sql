WITH centers AS (
    SELECT *, CASE WHEN country = 'KR' THEN kind ELSE 'not_kr' END AS label
    FROM (SELECT *, list_min([address.alpha2 FOR address IN addresses]) AS country FROM centers_center)
),
posts AS (
    SELECT * FROM activity_log
    WHERE action = 'create' AND menu IN ('report', 'album', 'notice') AND center IS NOT NULL
),
active AS (
    SELECT date_trunc('month', log_date)::DATE AS log_month, label AS kind,
        count(DISTINCT center) AS active_centers, count(DISTINCT event_id) AS posts
    FROM posts JOIN centers ON id = center WHERE label IS NOT NULL GROUP BY ALL
)
SELECT *, active_centers / (SELECT count(*) FROM centers c WHERE c.label = a.kind) AS active_share
FROM active a
