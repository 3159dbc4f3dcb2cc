SELECT strftime(log_date, 'log-%Y.%m.%d') AS folder, count(*) AS lines FROM activity_log GROUP BY log_date
