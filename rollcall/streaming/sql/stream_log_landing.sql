SELECT log_date, count(*) AS event_count, count(*) FILTER (ts::DATE < log_date) AS late_events,
    count(*) FILTER (ts IS NULL) AS untimed_events, min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT DISTINCT * FROM activity_log) GROUP BY log_date
