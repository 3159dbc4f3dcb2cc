WITH accounts AS (SELECT id FROM users_user),
orphans AS (SELECT id FROM families_child WHERE user_id IS NOT NULL AND user_id NOT IN (FROM accounts)),
abandoned AS (SELECT workspace_id FROM workspace WHERE user_pk IS NOT NULL AND user_pk NOT IN (FROM accounts)),
judged (table_name, hit, stays, nulls) AS (
    SELECT 'centers_admin', hit, NOT hit,
        (id IS NULL)::INT + (user_id IS NULL)::INT + (center_id IS NULL)::INT
    FROM (SELECT *, (user_id IS NOT NULL AND user_id NOT IN (FROM accounts)) IS TRUE AS hit FROM centers_admin)
    UNION ALL
    SELECT 'employments_employment', hit, NOT hit,
        (id IS NULL)::INT + (teacher_id IS NULL)::INT + (center_id IS NULL)::INT +
        (class_in_charge_id IS NULL)::INT + (user_id IS NULL)::INT + (date_approved IS NULL)::INT +
        (is_approved IS NULL)::INT + (date_left IS NULL)::INT
    FROM (SELECT *, (user_id IS NOT NULL AND user_id NOT IN (FROM accounts)) IS TRUE AS hit FROM employments_employment)
    UNION ALL
    SELECT 'families_child', hit, NOT hit,
        (id IS NULL)::INT + (date_birth IS NULL)::INT + (gender IS NULL)::INT + (parent_id IS NULL)::INT +
        (user_id IS NULL)::INT
    FROM (SELECT *, (user_id IS NOT NULL AND user_id NOT IN (FROM accounts)) IS TRUE AS hit FROM families_child)
    UNION ALL
    SELECT 'push_device', hit, NOT hit,
        (id IS NULL)::INT + (user_id IS NULL)::INT + (app_version IS NULL)::INT + (os IS NULL)::INT +
        (push_type IS NULL)::INT + (last_login IS NULL)::INT + (last_logout IS NULL)::INT
    FROM (SELECT *, (user_id IS NOT NULL AND user_id NOT IN (FROM accounts)) IS TRUE AS hit FROM push_device)
    UNION ALL
    SELECT 'enrollments_enrollment', hit, NOT hit,
        (id IS NULL)::INT + (child_id IS NULL)::INT + (center_id IS NULL)::INT +
        (belong_to_class_id IS NULL)::INT + (date_approved IS NULL)::INT + (is_approved IS NULL)::INT +
        (date_left IS NULL)::INT
    FROM (SELECT *, (child_id IN (FROM orphans)) IS TRUE AS hit FROM enrollments_enrollment)
    UNION ALL
    SELECT 'workspace', hit, NOT hit,
        (workspace_id IS NULL)::INT + (username IS NULL)::INT + (user_pk IS NULL)::INT +
        (child_info IS NULL)::INT + (shelf_period IS NULL)::INT + (created_at IS NULL)::INT +
        (modified_at IS NULL)::INT + (in_cart IS NULL)::INT + (notes_from_home IS NULL)::INT +
        (notes_from_center IS NULL)::INT + (short_notes IS NULL)::INT + (notes_without_photo IS NULL)::INT +
        (note_comments IS NULL)::INT + (albums IS NULL)::INT + (off_ratio_photos IS NULL)::INT +
        (device_model IS NULL)::INT + (device_version IS NULL)::INT + (device_os IS NULL)::INT +
        (device_id IS NULL)::INT + (status IS NULL)::INT + (filter1_1 IS NULL)::INT + (filter1_2 IS NULL)::INT
        + (filter2 IS NULL)::INT + (filter3 IS NULL)::INT + (filter4 IS NULL)::INT + (filter5 IS NULL)::INT +
        (filter6 IS NULL)::INT + (task_progress IS NULL)::INT
    FROM (SELECT *, (workspace_id IN (FROM abandoned)) IS TRUE AS hit FROM workspace)
    UNION ALL
    SELECT 'activity_log', hit, true,
        (event_id IS NULL)::INT + (log_date IS NULL)::INT + (ts IS NULL)::INT + (menu IS NULL)::INT +
        (action IS NULL)::INT + (center IS NULL)::INT + (user_id IS NULL OR hit)::INT + (post_id IS NULL)::INT
        + (message IS NULL OR hit)::INT
    FROM (SELECT *, (user_id IS NOT NULL AND user_id NOT IN (FROM accounts)) IS TRUE AS hit FROM activity_log)
    UNION ALL
    SELECT 'order_item', hit, true,
        (item_id IS NULL)::INT + (order_id IS NULL)::INT + (order_date IS NULL)::INT +
        (user_id IS NULL OR hit)::INT + (product_sku IS NULL)::INT + (product_id IS NULL)::INT +
        (product_name IS NULL)::INT + (vendor_id IS NULL)::INT + (price_sale IS NULL)::INT +
        (product_option IS NULL)::INT + (sum_price_sale IS NULL)::INT + (product_quantity IS NULL)::INT +
        (product_sale_price IS NULL)::INT + (product_discount_price IS NULL)::INT +
        (product_refund_quantity IS NULL)::INT + (product_refund_payment_price IS NULL)::INT +
        (product_settle_price IS NULL)::INT + (product_status IS NULL)::INT + (shipping_status IS NULL)::INT +
        (invoice_date IS NULL)::INT + (shipping_name IS NULL)::INT + (invoice_number IS NULL)::INT +
        (pages IS NULL)::INT + (username IS NULL OR hit)::INT + (ws_id IS NULL)::INT
    FROM (SELECT *, (user_id IS NOT NULL AND user_id NOT IN (FROM accounts)) IS TRUE AS hit FROM order_item)
    UNION ALL
    SELECT 'order_table', hit, true,
        (order_id IS NULL)::INT + (order_number IS NULL)::INT + (order_date IS NULL)::INT +
        (order_status IS NULL)::INT + (user_username IS NULL OR hit)::INT + (user_id IS NULL OR hit)::INT +
        (order_quantity IS NULL)::INT + (order_payment_price IS NULL)::INT +
        (order_discount_price IS NULL)::INT + (order_shipping_cost IS NULL)::INT +
        (order_payment_amount IS NULL)::INT + (order_refund_payment_price IS NULL)::INT +
        (order_settle_amount IS NULL)::INT + (payment_method IS NULL)::INT + (payment_date IS NULL)::INT
    FROM (SELECT *, (user_id IS NOT NULL AND user_id NOT IN (FROM accounts)) IS TRUE AS hit FROM order_table)
    UNION ALL
    SELECT 'centers_center', hit, true,
        (id IS NULL)::INT + (created IS NULL)::INT + (modified IS NULL)::INT + (name IS NULL)::INT +
        (kind IS NULL)::INT + (type_id IS NULL)::INT + (num_registration IS NULL)::INT +
        (unique_key IS NULL)::INT + (portal_center_id IS NULL)::INT + (phone IS NULL)::INT +
        (language IS NULL)::INT + (homepage_domain IS NULL)::INT + (main_admin_user_id IS NULL OR hit)::INT +
        (hash IS NULL)::INT + (status IS NULL)::INT + (app_type IS NULL)::INT + (type_name IS NULL)::INT +
        (portal_code IS NULL)::INT + (addresses IS NULL)::INT
    FROM (SELECT *, (main_admin_user_id IS NOT NULL AND main_admin_user_id NOT IN (FROM accounts)) IS TRUE AS hit FROM centers_center)
),
names (table_name) AS (
    VALUES ('centers_admin'), ('employments_employment'), ('families_child'), ('push_device'), ('workspace'),
        ('enrollments_enrollment'), ('activity_log'), ('order_item'), ('order_table'), ('centers_center')
)
SELECT table_name, count(*) FILTER (NOT stays) AS removed, count(*) FILTER (hit AND stays) AS blanked,
    count(*) FILTER (stays) AS row_count, coalesce(sum(nulls) FILTER (stays), 0)::BIGINT AS null_cells
FROM names LEFT JOIN judged USING (table_name)
GROUP BY table_name
