-- DuckDB divides decimals as doubles, so dividing by 1.1 is written as an exact multiplication.
SELECT item_id, order_id, user_id, product_sku, product_name, vendor_id,
    CAST(CAST(price_sale AS DECIMAL(18, 0)) * 0.90909090909090909091 AS DECIMAL(23, 4)) AS price_sale,
    product_option,
    CAST(CAST(sum_price_sale AS DECIMAL(18, 0)) * 0.90909090909090909091 AS DECIMAL(23, 4)) AS sum_price_sale,
    product_quantity,
    CAST(CAST(product_sale_price AS DECIMAL(18, 0)) * 0.90909090909090909091 AS DECIMAL(23, 4))
        AS product_sale_price,
    CAST(CAST(product_discount_price AS DECIMAL(18, 0)) * 0.90909090909090909091 AS DECIMAL(23, 4))
        AS product_discount_price,
    product_refund_quantity,
    CAST(CAST(product_refund_payment_price AS DECIMAL(18, 0)) * 0.90909090909090909091 AS DECIMAL(23, 4))
        AS product_refund_payment_price,
    CAST(CAST(product_settle_price AS DECIMAL(18, 0)) * 0.90909090909090909091 AS DECIMAL(23, 4)) AS revenue,
    product_status, shipping_status, invoice_date, shipping_name, invoice_number, pages, username, ws_id
FROM order_item
WHERE product_status IN ('상품 준비중', '배송 준비중', '배송중', '배송 완료', '부분 환불')
