SELECT u.id AS user_id, u.alpha2, d.id AS device_id,
    CASE WHEN d.push_type = 'apns' THEN 'ios' ELSE 'android' END AS platform, d.app_version
FROM users_user u JOIN push_device d ON d.user_id = u.id
WHERE u.subscription AND u.last_login >= TIMESTAMP '2023-12-01'
  AND d.push_type IS NOT NULL AND d.last_login IS NOT NULL
  AND (d.last_logout IS NULL OR d.last_logout < d.last_login)
QUALIFY row_number() OVER (PARTITION BY u.id ORDER BY d.last_login DESC, d.id DESC) = 1
