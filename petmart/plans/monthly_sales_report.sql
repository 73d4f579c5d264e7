-- on staged sales
-- Monthly revenue, orders, average order and change from the previous month
-- with sales. Money is summed in exact cents; ratios are rounded half up
-- with integer arithmetic.
, sales AS (
    SELECT sale_date,
           CAST(COALESCE(ROUND(CAST(sale_total_price AS DECIMAL(24, 6)), 2), 0) AS DECIMAL(18, 2)) AS price
    FROM staged
    WHERE sale_date IS NOT NULL
),
months AS (
    SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month_start,
           CAST(SUM(CAST(price * 100 AS HUGEINT)) AS HUGEINT) AS rev_c,
           COUNT(*) AS orders
    FROM sales
    GROUP BY 1
),
with_previous AS (
    SELECT *, LAG(rev_c) OVER (ORDER BY month_start) AS prev_c
    FROM months
)
SELECT CAST(year(month_start) AS INTEGER) AS calendar_year,
       CAST(month(month_start) AS INTEGER) AS calendar_month,
       month_start,
       CAST(rev_c AS DOUBLE) / 100 AS total_revenue,
       orders AS total_orders,
       CAST(sign(rev_c) * ((2 * abs(rev_c) + orders) // (2 * orders)) AS DOUBLE) / 100 AS avg_order_amount,
       CAST(prev_c AS DOUBLE) / 100 AS previous_month_revenue,
       CAST(rev_c - COALESCE(prev_c, 0) AS DOUBLE) / 100 AS revenue_delta,
       CASE WHEN prev_c <> 0 THEN
           CAST(sign(rev_c - prev_c) * sign(prev_c)
                * ((2 * abs(rev_c - prev_c) * 10000 + abs(prev_c)) // (2 * abs(prev_c))) AS DOUBLE) / 100
       END AS revenue_delta_pct,
       CAST(SUM(rev_c) OVER (PARTITION BY year(month_start)) AS DOUBLE) / 100 AS calendar_year_revenue
FROM with_previous
