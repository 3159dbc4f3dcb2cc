SELECT * FROM activity_log WHERE log_date = DATE '2024-01-15'
