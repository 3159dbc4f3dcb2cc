SELECT alpha2, type, count(*) AS user_count
FROM users_user WHERE alpha2 IS NOT NULL AND type IS NOT NULL GROUP BY alpha2, type
