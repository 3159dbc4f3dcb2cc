-- DuckDB divides decimals as doubles, so dividing by 1.1 is written as an exact multiplication.
SELECT order_id, order_number, order_date, order_status, user_username, user_id, order_quantity,
    CAST(CAST(order_payment_price AS DECIMAL(18, 0)) * 0.90909090909090909091 AS DECIMAL(23, 4))
        AS order_payment_price,
    CAST(CAST(order_discount_price AS DECIMAL(18, 0)) * 0.90909090909090909091 AS DECIMAL(23, 4))
        AS order_discount_price,
    CAST(CAST(order_shipping_cost AS DECIMAL(18, 0)) * 0.90909090909090909091 AS DECIMAL(23, 4))
        AS order_shipping_cost,
    CAST(CAST(order_payment_amount AS DECIMAL(18, 0)) * 0.90909090909090909091 AS DECIMAL(23, 4))
        AS order_payment_amount,
    CAST(CAST(order_refund_payment_price AS DECIMAL(18, 0)) * 0.90909090909090909091 AS DECIMAL(23, 4))
        AS order_refund_payment_price,
    CAST(CAST(order_settle_amount AS DECIMAL(18, 0)) * 0.90909090909090909091 AS DECIMAL(23, 4))
        AS order_settle_amount,
    payment_method, payment_date
FROM order_table
