WITH posts AS (
    SELECT * FROM activity_log
    WHERE action = 'create' AND menu IN ('report', 'album', 'notice') AND center IS NOT NULL
),
days AS (SELECT DISTINCT center AS center_id, log_date FROM posts WHERE isodow(log_date) <= 5),
marked AS (
    SELECT *, lag(log_date) OVER (PARTITION BY center_id ORDER BY log_date)
        IS DISTINCT FROM log_date - CASE WHEN isodow(log_date) = 1 THEN 3 ELSE 1 END AS begins
    FROM days
),
runs AS (
    SELECT center_id, count(*) AS length, min(log_date) AS first_day, max(log_date) AS last_day
    FROM (SELECT *, sum(begins::INTEGER) OVER (PARTITION BY center_id ORDER BY log_date) AS run FROM marked)
    GROUP BY center_id, run
)
SELECT center_id, (sum(length) OVER own)::BIGINT AS posting_days, count(*) OVER own AS streaks,
    length AS longest_days, first_day AS longest_start, last_day AS longest_end
FROM runs
WINDOW own AS (PARTITION BY center_id)
QUALIFY row_number() OVER (PARTITION BY center_id ORDER BY length DESC, first_day) = 1
