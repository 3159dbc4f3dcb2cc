WITH cells (column_name, value) AS (
    SELECT 'centers_center.kind', kind FROM centers_center
    UNION ALL SELECT 'users_user.type', type FROM users_user
    UNION ALL SELECT 'users_user.alpha2', alpha2 FROM users_user
    UNION ALL SELECT 'push_device.push_type', push_type FROM push_device
    UNION ALL SELECT 'push_device.os', os FROM push_device
    UNION ALL SELECT 'activity_log.menu', menu FROM activity_log
    UNION ALL SELECT 'activity_log.action', action FROM activity_log
    UNION ALL SELECT 'order_item.product_status', product_status FROM order_item
    UNION ALL SELECT 'refund.status', status FROM refund
    UNION ALL SELECT 'workspace.in_cart', in_cart FROM workspace
    UNION ALL SELECT 'workspace.device_os', device_os FROM workspace
),
spellings AS (
    SELECT column_name, value, count(*) AS row_count,
        translate(replace(value, ' ', ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain
    FROM cells WHERE value IS NOT NULL GROUP BY column_name, value
)
SELECT column_name, value,
    first(value) OVER (PARTITION BY column_name, plain ORDER BY row_count DESC, value) AS usual_value, row_count
FROM spellings
QUALIFY value <> usual_value
