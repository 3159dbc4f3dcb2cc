-- DuckDB divides decimals as doubles, so dividing by 1.1 is written as an exact multiplication.
WITH sold AS (
    SELECT DISTINCT * FROM order_item
    WHERE product_status IN ('상품 준비중', '배송 준비중', '배송중', '배송 완료', '부분 환불')
),
drafts AS (
    SELECT * FROM workspace
    QUALIFY row_number() OVER (PARTITION BY workspace_id ORDER BY modified_at DESC) = 1
),
repaid AS (
    SELECT item_id, count(*) AS refunds, sum(refund_payment_price) AS gross
    FROM (SELECT DISTINCT * FROM refund WHERE status = 'completed') GROUP BY item_id
)
SELECT i.item_id, i.order_id, i.user_id, i.product_sku, i.ws_id,
    CAST(CAST(i.product_settle_price AS DECIMAL(18, 0)) * 0.90909090909090909091 AS DECIMAL(23, 4)) AS revenue,
    o.payment_method, o.payment_date, coalesce(r.refunds, 0) AS refunds,
    CAST(CAST(coalesce(r.gross, 0) AS DECIMAL(18, 0)) * 0.90909090909090909091 AS DECIMAL(23, 4)) AS refunded,
    d.status AS ws_status, d.device_os
FROM sold i
LEFT JOIN (SELECT DISTINCT * FROM order_table) o ON o.order_id = i.order_id
LEFT JOIN repaid r ON r.item_id = i.item_id
LEFT JOIN drafts d ON d.workspace_id = i.ws_id
