-- DuckDB divides decimals as doubles, so dividing by 1.1 is written as an exact multiplication.
SELECT order_id, order_settle_amount AS gross,
    CAST(CAST(order_settle_amount AS DECIMAL(18, 0)) * 0.90909090909090909091 AS DECIMAL(23, 4)) AS net
FROM order_table
