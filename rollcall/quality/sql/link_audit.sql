WITH known (target, id) AS (
    SELECT 'centers_center', id FROM centers_center
    UNION SELECT 'users_user', id FROM users_user
    UNION SELECT 'families_child', id FROM families_child
    UNION SELECT 'order_table', order_id FROM order_table
    UNION SELECT 'order_item', item_id FROM order_item
    UNION SELECT 'workspace', workspace_id FROM workspace
),
links (link, target, ids) AS (
    SELECT 'centers_admin.center_id', 'centers_center', list(center_id) FROM centers_admin
    UNION ALL
    SELECT 'employments_employment.center_id', 'centers_center', list(center_id) FROM employments_employment
    UNION ALL
    SELECT 'enrollments_enrollment.center_id', 'centers_center', list(center_id) FROM enrollments_enrollment
    UNION ALL
    SELECT 'activity_log.center', 'centers_center', list(center) FROM activity_log
    UNION ALL
    SELECT 'centers_admin.user_id', 'users_user', list(user_id) FROM centers_admin
    UNION ALL
    SELECT 'employments_employment.user_id', 'users_user', list(user_id) FROM employments_employment
    UNION ALL
    SELECT 'families_child.user_id', 'users_user', list(user_id) FROM families_child
    UNION ALL
    SELECT 'push_device.user_id', 'users_user', list(user_id) FROM push_device
    UNION ALL
    SELECT 'activity_log.user_id', 'users_user', list(user_id) FROM activity_log
    UNION ALL
    SELECT 'order_table.user_id', 'users_user', list(user_id) FROM order_table
    UNION ALL
    SELECT 'workspace.user_pk', 'users_user', list(user_pk) FROM workspace
    UNION ALL
    SELECT 'enrollments_enrollment.child_id', 'families_child', list(child_id) FROM enrollments_enrollment
    UNION ALL
    SELECT 'order_item.order_id', 'order_table', list(order_id) FROM order_item
    UNION ALL
    SELECT 'refund.item_id', 'order_item', list(item_id) FROM refund
    UNION ALL
    SELECT 'order_item.ws_id', 'workspace', list(ws_id) FROM order_item
),
uses AS (SELECT link, target, unnest(ids) AS id FROM links)
SELECT l.link, count(u.link) AS row_count,
    count(u.link) FILTER (u.id IS NULL) AS null_rows,
    count(u.id) FILTER (k.id IS NULL) AS dangling_rows,
    count(DISTINCT u.id) FILTER (k.id IS NULL) AS missing_ids
FROM (SELECT link FROM links) l
LEFT JOIN uses u ON u.link = l.link
LEFT JOIN known k ON k.target = u.target AND k.id = u.id
GROUP BY l.link
