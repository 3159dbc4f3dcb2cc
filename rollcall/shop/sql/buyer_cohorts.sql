-- DuckDB divides decimals as doubles, so dividing by 1.1 is written as an exact multiplication.
WITH paid AS (
    SELECT *, date_trunc('month', min(payment_date) OVER (PARTITION BY user_id))::DATE AS cohort_month
    FROM (SELECT DISTINCT * FROM order_table WHERE user_id IS NOT NULL AND payment_date IS NOT NULL)
),
cells AS (
    SELECT cohort_month, date_diff('month', cohort_month, payment_date::DATE)::INTEGER AS months_since,
        count(DISTINCT user_id) AS buyers, count(*) AS order_count,
        sum(coalesce(order_settle_amount, 0)) AS gross
    FROM paid GROUP BY ALL
)
SELECT * EXCLUDE (gross),
    buyers / (SELECT count(DISTINCT user_id) FROM paid p WHERE p.cohort_month = c.cohort_month) AS buyer_share,
    CAST(CAST(gross AS DECIMAL(18, 0)) * 0.90909090909090909091 AS DECIMAL(23, 4)) AS revenue
FROM cells c
