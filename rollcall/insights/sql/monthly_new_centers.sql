WITH centers AS (
    SELECT *, CASE WHEN country = 'KR' THEN kind ELSE 'not_kr' END AS label
    FROM (SELECT *, list_min([address.alpha2 FOR address IN addresses]) AS country FROM centers_center)
),
counts AS (
    SELECT date_trunc('month', created)::DATE AS created_month, label AS kind, count(*) AS center_count
    FROM centers WHERE created IS NOT NULL AND label IS NOT NULL GROUP BY ALL
)
SELECT c.*, c.center_count - coalesce(p.center_count, 0) AS month_change,
    (sum(c.center_count) OVER (PARTITION BY c.kind ORDER BY c.created_month))::BIGINT AS running_total
FROM counts c LEFT JOIN counts p ON p.kind = c.kind AND p.created_month = c.created_month - INTERVAL 1 MONTH
