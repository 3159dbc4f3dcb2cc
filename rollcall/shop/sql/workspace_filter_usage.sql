WITH sold AS (
    SELECT DISTINCT * FROM order_item
    WHERE product_status IN ('상품 준비중', '배송 준비중', '배송중', '배송 완료', '부분 환불')
),
drafts AS (
    SELECT * FROM workspace
    QUALIFY row_number() OVER (PARTITION BY workspace_id ORDER BY modified_at DESC) = 1
),
flags AS (
    SELECT EXISTS (SELECT 1 FROM sold WHERE ws_id = workspace_id) AS is_bought,
        unnest(['filter1_1', 'filter1_2', 'filter2', 'filter3', 'filter4', 'filter5', 'filter6']) AS filter_name,
        unnest([filter1_1, filter1_2, filter2, filter3, filter4, filter5, filter6]) AS flag
    FROM drafts
)
SELECT filter_name, CASE flag WHEN 'Y' THEN 'on' WHEN 'N' THEN 'off' ELSE 'unknown' END AS setting,
    count(*) AS drafts, count(*) FILTER (is_bought) AS bought, bought / count(*) AS buy_rate
FROM flags GROUP BY filter_name, setting
