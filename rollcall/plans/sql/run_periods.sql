SELECT DISTINCT log_date AS run_date, date_trunc('month', log_date - INTERVAL 1 MONTH)::DATE AS cutoff,
    last_day(log_date - INTERVAL 1 MONTH) AS month_end
FROM activity_log
