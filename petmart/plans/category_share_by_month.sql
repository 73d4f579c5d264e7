-- on staged sales with product_dimension
-- Each category's share of its month's revenue, exact in cents and rounded
-- half up with integer arithmetic; NULL when the month's revenue is 0.
, category_months AS (
    SELECT CAST(date_trunc('month', k.sale_date) AS DATE) AS month_start,
           p.product_category,
           SUM(CAST(ROUND(COALESCE(ROUND(CAST(k.sale_total_price AS DECIMAL(24, 6)), 2), 0) * 100) AS HUGEINT))
               AS rev_c
    FROM keyed k
    JOIN dim_products p USING (product_nk)
    WHERE k.sale_date IS NOT NULL
    GROUP BY 1, 2
),
with_month AS (
    SELECT *, SUM(rev_c) OVER (PARTITION BY month_start) AS month_c
    FROM category_months
)
SELECT month_start, product_category,
       CAST(rev_c AS DOUBLE) / 100 AS total_revenue,
       CASE WHEN month_c <> 0 THEN
           CAST(sign(rev_c) * sign(month_c) * ((2 * abs(rev_c) * 10000 + abs(month_c)) // (2 * abs(month_c)))
                AS DOUBLE) / 100
       END AS share_pct
FROM with_month
