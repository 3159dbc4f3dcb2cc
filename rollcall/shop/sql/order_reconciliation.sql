WITH lines AS (
    SELECT order_id, sum(coalesce(product_quantity, 0))::BIGINT AS line_quantity,
        sum(coalesce(product_sale_price, 0))::BIGINT AS line_price
    FROM (SELECT DISTINCT * FROM order_item WHERE order_id IS NOT NULL) GROUP BY order_id
)
SELECT coalesce(h.order_id, l.order_id) AS order_id,
    CASE
        WHEN h.order_id IS NULL THEN 'no_header'
        WHEN l.order_id IS NULL THEN 'no_lines'
        WHEN h.order_quantity IS DISTINCT FROM l.line_quantity THEN 'quantity'
        WHEN h.order_payment_price IS DISTINCT FROM l.line_price THEN 'price'
    END AS problem,
    h.order_quantity AS header_quantity, l.line_quantity, h.order_payment_price AS header_price, l.line_price
FROM (SELECT DISTINCT * FROM order_table) h FULL JOIN lines l ON l.order_id = h.order_id
WHERE problem IS NOT NULL
