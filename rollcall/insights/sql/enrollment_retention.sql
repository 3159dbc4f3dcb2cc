WITH centers AS (
    SELECT *, CASE WHEN country = 'KR' THEN kind ELSE 'not_kr' END AS label
    FROM (SELECT *, list_min([address.alpha2 FOR address IN addresses]) AS country FROM centers_center)
),
checks AS (
    SELECT e.date_approved::DATE AS approved, e.date_left::DATE AS departed, c.label AS kind,
        unnest([30, 90, 180, 365]) AS horizon_days
    FROM enrollments_enrollment e JOIN centers c ON c.id = e.center_id WHERE c.label IS NOT NULL
)
SELECT date_trunc('month', approved)::DATE AS approval_month, kind, horizon_days, count(*) AS observed,
    count(*) FILTER (departed IS NULL OR departed > approved + horizon_days) AS retained,
    retained / observed AS retention
FROM checks
WHERE approved + horizon_days <= DATE '2024-01-15'
GROUP BY approval_month, kind, horizon_days
