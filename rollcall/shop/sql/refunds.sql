-- DuckDB divides decimals as doubles, so dividing by 1.1 is written as an exact multiplication.
SELECT refund_id, refund_date, item_id, refund_quantity,
    CAST(CAST(refund_shipping_cost AS DECIMAL(18, 0)) * 0.90909090909090909091 AS DECIMAL(23, 4))
        AS refund_shipping_cost,
    CAST(CAST(refund_payment_price AS DECIMAL(18, 0)) * 0.90909090909090909091 AS DECIMAL(23, 4))
        AS refund_payment_price,
    status
FROM refund
