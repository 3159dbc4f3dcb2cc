WITH sold AS (
    SELECT DISTINCT * FROM order_item
    WHERE product_status IN ('상품 준비중', '배송 준비중', '배송중', '배송 완료', '부분 환불')
),
drafts AS (
    SELECT * FROM workspace
    QUALIFY row_number() OVER (PARTITION BY workspace_id ORDER BY modified_at DESC) = 1
),
steps AS (
    SELECT date_trunc('month', created_at)::DATE AS created_month, coalesce(device_os, 'unknown') AS device_os,
        task_progress = '100%' AS is_finished, in_cart = 'Y' AS is_carted,
        EXISTS (SELECT 1 FROM sold WHERE ws_id = workspace_id) AS is_bought
    FROM drafts WHERE created_at IS NOT NULL
)
SELECT created_month, device_os, count(*) AS drafts, count(*) FILTER (is_finished) AS finished,
    count(*) FILTER (is_finished AND is_carted) AS carted,
    count(*) FILTER (is_finished AND is_carted AND is_bought) AS bought,
    count(*) FILTER (is_bought) - bought AS bought_otherwise
FROM steps GROUP BY created_month, device_os
