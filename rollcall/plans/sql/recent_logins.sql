SELECT id AS user_id, * EXCLUDE (id)
FROM users_user WHERE alpha2 IS NOT NULL AND last_login >= TIMESTAMP '2023-12-01'
