SELECT id AS user_id, strftime(date_joined, '%Y.%m.%d') AS name_date,
    strftime(date_joined, '%Y-%m-%d') AS iso_date, strftime(date_joined, '%Y-%m-%d %H:%M:%S') AS clock_time
FROM users_user WHERE alpha2 IS NOT NULL
