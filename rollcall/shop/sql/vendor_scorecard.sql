-- DuckDB divides decimals as doubles, so dividing by 1.1 is written as an exact multiplication.
WITH repaid AS (
    SELECT item_id, sum(refund_payment_price) AS gross
    FROM (SELECT DISTINCT * FROM refund WHERE status = 'completed') GROUP BY item_id
)
SELECT vendor_id, date_trunc('month', order_date)::DATE AS order_month, count(*) AS item_count,
    count(r.item_id) AS refunded_items, refunded_items / item_count AS refund_rate,
    CAST(CAST(sum(coalesce(gross, 0)) AS DECIMAL(18, 0)) * 0.90909090909090909091 AS DECIMAL(23, 4)) AS refunded,
    median((invoice_date::DATE - order_date::DATE)::DOUBLE) FILTER (invoice_date >= order_date)
        AS median_dispatch_days
FROM (SELECT DISTINCT * FROM order_item) i LEFT JOIN repaid r ON r.item_id = i.item_id
WHERE vendor_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY vendor_id, order_month
