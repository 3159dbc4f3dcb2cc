SELECT id AS user_id, * EXCLUDE (id)
FROM users_user
WHERE type IN ('teacher', 'parent') AND alpha2 = 'KR' AND date_joined >= TIMESTAMP '2023-12-01'
