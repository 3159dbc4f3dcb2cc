WITH steps AS (
    SELECT user_id, lag(center_id) OVER career AS from_center_id, center_id AS to_center_id,
        date_approved::DATE - (lag(date_left) OVER career)::DATE AS gap
    FROM employments_employment
    WHERE user_id IS NOT NULL AND center_id IS NOT NULL AND date_approved IS NOT NULL
    WINDOW career AS (PARTITION BY user_id ORDER BY date_approved, id)
)
SELECT from_center_id, to_center_id, count(*) AS moves, count(DISTINCT user_id) AS teachers,
    avg(gap) AS mean_gap_days
FROM steps WHERE from_center_id <> to_center_id GROUP BY ALL
