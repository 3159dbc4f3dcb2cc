WITH grains AS (
    SELECT unnest(['country_type', 'country', 'type', 'total']) AS grain,
        unnest([u.alpha2, u.alpha2, 'all', 'all']) AS alpha2,
        unnest([u.type, 'all', u.type, 'all']) AS type,
        last_login, subscription, third_party_consent
    FROM users_user u WHERE u.alpha2 IS NOT NULL AND u.type IS NOT NULL
)
SELECT grain, alpha2, type, count(*) AS users,
    count(*) FILTER (last_login >= TIMESTAMP '2023-12-01') AS logged_in,
    count(*) FILTER (subscription) AS subscribed,
    count(*) FILTER (third_party_consent) AS consenting
FROM grains GROUP BY ALL
