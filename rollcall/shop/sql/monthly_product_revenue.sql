-- DuckDB divides decimals as doubles, so dividing by 1.1 is written as an exact multiplication.
WITH sold AS (
    SELECT DISTINCT * FROM order_item
    WHERE product_status IN ('상품 준비중', '배송 준비중', '배송중', '배송 완료', '부분 환불')
),
products AS (
    SELECT date_trunc('month', o.payment_date)::DATE AS pay_month, product_sku,
        count(DISTINCT order_id) AS order_count, sum(coalesce(product_quantity, 0))::BIGINT AS units,
        sum(coalesce(product_settle_price, 0)) AS gross
    FROM sold JOIN (SELECT DISTINCT * FROM order_table) o USING (order_id)
    WHERE product_sku IS NOT NULL AND o.payment_date IS NOT NULL GROUP BY ALL
)
SELECT pay_month, product_sku, order_count, units,
    CAST(CAST(gross AS DECIMAL(18, 0)) * 0.90909090909090909091 AS DECIMAL(23, 4)) AS revenue,
    rank() OVER (PARTITION BY pay_month ORDER BY gross DESC) AS rank_in_month
FROM products
