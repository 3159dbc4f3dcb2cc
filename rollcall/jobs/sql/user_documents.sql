WITH fields AS (
    SELECT id AS user_id, username, type, phone,
        strftime(date_joined, '%Y-%m-%d %H:%M:%S') AS date_joined,
        strftime(last_login, '%Y-%m-%d %H:%M:%S') AS last_login,
        strftime(subscription_updated_at, '%Y-%m-%d %H:%M:%S') AS subscription_updated_at,
        alpha2, subscription, third_party_consent
    FROM users_user WHERE alpha2 IS NOT NULL
)
SELECT 'users-2024.01.15' AS index_name, row_number() OVER (ORDER BY user_id) - 1 AS doc_id, user_id,
    date_joined, to_json(fields)::VARCHAR AS source
FROM fields
