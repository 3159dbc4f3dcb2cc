WITH lines AS (SELECT DISTINCT item_id, coalesce(product_refund_payment_price, 0) AS line_amount FROM order_item),
repaid AS (
    SELECT item_id, sum(refund_payment_price)::BIGINT AS gross
    FROM (SELECT DISTINCT * FROM refund WHERE status = 'completed' AND item_id IS NOT NULL) GROUP BY item_id
)
SELECT item_id, CASE
        WHEN line_amount IS NULL THEN 'no_line'
        WHEN line_amount < coalesce(gross, 0) THEN 'line_too_low'
        ELSE 'line_too_high'
    END AS problem,
    line_amount, coalesce(gross, 0) AS refund_amount
FROM lines FULL JOIN repaid USING (item_id)
WHERE line_amount IS DISTINCT FROM refund_amount
