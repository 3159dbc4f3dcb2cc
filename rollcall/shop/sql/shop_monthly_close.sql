WITH orders AS (SELECT DISTINCT * FROM order_table),
bookings AS (
    SELECT true AS paid, payment_date AS booked_at, payment_method AS method, order_payment_amount AS amount FROM orders
    UNION ALL
    SELECT false, refund_date, payment_method, refund_payment_price
    FROM (SELECT DISTINCT * FROM refund WHERE status = 'completed')
    LEFT JOIN (SELECT DISTINCT item_id, order_id FROM order_item) USING (item_id)
    LEFT JOIN orders USING (order_id)
),
months AS (
    SELECT date_trunc('month', booked_at)::DATE AS book_month, coalesce(method, 'unknown') AS payment_method,
        count(*) FILTER (paid) AS payments, count(*) FILTER (NOT paid) AS refunds,
        coalesce(sum(amount) FILTER (paid), 0)::BIGINT AS charged,
        coalesce(sum(amount) FILTER (NOT paid), 0)::BIGINT AS refunded
    FROM bookings WHERE booked_at IS NOT NULL GROUP BY ALL
)
SELECT *,
    ((sign(charged - refunded) * ((abs(charged - refunded)::HUGEINT * 200000 + 11) // 22))::DECIMAL(27, 0) * 0.0001)
        ::DECIMAL(23, 4) AS net,
    (charged - refunded - net)::DECIMAL(23, 4) AS vat
FROM months
