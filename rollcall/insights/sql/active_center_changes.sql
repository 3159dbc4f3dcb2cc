WITH posts AS (
    SELECT * FROM activity_log
    WHERE action = 'create' AND menu IN ('report', 'album', 'notice') AND center IS NOT NULL
),
weeks AS (SELECT DISTINCT date_trunc('week', log_date)::DATE AS week_start FROM activity_log),
posted AS (SELECT DISTINCT date_trunc('week', log_date)::DATE AS week, center FROM posts),
states AS (
    SELECT week_start, center, bool_or(week = week_start) AS this_week,
        bool_or(week = week_start - 7) AS last_week, bool_or(week < week_start) AS ever_before
    FROM weeks LEFT JOIN posted ON week <= week_start GROUP BY ALL
)
SELECT week_start,
    count(*) FILTER (this_week) AS active,
    count(*) FILTER (this_week AND NOT ever_before) AS first_seen,
    count(*) FILTER (this_week AND last_week) AS retained,
    count(*) FILTER (this_week AND ever_before AND NOT last_week) AS returned,
    count(*) FILTER (last_week AND NOT this_week) AS lost
FROM states GROUP BY week_start
