WITH stays AS (
    SELECT center_id, user_id, NULL AS child_id, date_approved, date_left
    FROM employments_employment WHERE user_id IS NOT NULL
    UNION ALL
    SELECT center_id, NULL, child_id, date_approved, date_left
    FROM enrollments_enrollment WHERE child_id IS NOT NULL
)
SELECT center_id, census::DATE AS census_date, count(DISTINCT user_id) AS teachers,
    count(DISTINCT child_id) AS children
FROM stays
JOIN generate_series(TIMESTAMP '2018-01-01', TIMESTAMP '2024-01-01', INTERVAL 1 MONTH) AS months (census)
  ON date_approved <= census AND (date_left IS NULL OR date_left > census)
WHERE center_id IS NOT NULL
GROUP BY ALL
