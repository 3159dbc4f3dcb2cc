-- DuckDB divides decimals as doubles, so dividing by 1.1 is written as an exact multiplication.
WITH sold AS (
    SELECT DISTINCT * FROM order_item
    WHERE product_status IN ('상품 준비중', '배송 준비중', '배송중', '배송 완료', '부분 환불')
),
links AS (
    SELECT user_id, center_id, 'admin' AS role, 1 AS tier, row_number() OVER (ORDER BY id) AS place
    FROM centers_admin
    UNION ALL
    SELECT user_id, center_id, 'teacher', 2, row_number() OVER (ORDER BY id DESC)
    FROM employments_employment
    UNION ALL
    SELECT c.user_id, e.center_id, 'parent', 3, row_number() OVER (ORDER BY c.id, e.id)
    FROM enrollments_enrollment e JOIN families_child c ON c.id = e.child_id
),
affiliation AS (
    SELECT user_id, center_id, role
    FROM links
    WHERE user_id IS NOT NULL AND center_id IN (SELECT id FROM centers_center)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY tier, place) = 1
),
sales AS (
    SELECT center_id, c.kind, count(DISTINCT user_id) AS buyers, count(*) AS item_count,
        sum(coalesce(product_settle_price, 0)) AS gross
    FROM sold JOIN affiliation USING (user_id) JOIN centers_center c ON c.id = center_id GROUP BY ALL
)
SELECT * EXCLUDE (gross), CAST(CAST(gross AS DECIMAL(18, 0)) * 0.90909090909090909091 AS DECIMAL(23, 4)) AS revenue
FROM sales
