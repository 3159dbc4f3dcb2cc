WITH RECURSIVE traits AS (
    SELECT id, 'phone' AS sort, regexp_replace(phone, '[^0-9]', '', 'g') AS value FROM users_user
    UNION
    SELECT user_pk, 'device', device_id FROM workspace WHERE user_pk IN (SELECT id FROM users_user)
),
ties AS (
    SELECT DISTINCT a.id AS one, b.id AS other
    FROM traits a JOIN traits b USING (sort, value)
    WHERE a.id <> b.id AND replace(value, '0', '') <> ''
),
reach (user_id, reached) AS (
    SELECT one, one FROM ties
    UNION
    SELECT user_id, other FROM reach JOIN ties ON one = reached
)
SELECT user_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY user_id
