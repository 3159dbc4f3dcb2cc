SELECT * FROM order_item
WHERE product_status IN ('상품 준비중', '배송 준비중', '배송중', '배송 완료', '부분 환불')
