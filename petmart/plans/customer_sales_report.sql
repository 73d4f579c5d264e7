-- on staged sales with customer_dimension
-- Per customer with dated sales: exact spend in cents, orders, average
-- ticket (rounded half up with integer arithmetic), buying customers of the
-- same country and a dense rank by spend then orders.
, customer_totals AS (
    SELECT d.customer_key, d.customer_full_name, d.customer_country,
           SUM(CAST(ROUND(COALESCE(ROUND(CAST(k.sale_total_price AS DECIMAL(24, 6)), 2), 0) * 100)
               AS HUGEINT)) AS rev_c,
           COUNT(*) AS orders
    FROM keyed k
    JOIN dim_customers d USING (customer_nk)
    WHERE k.sale_date IS NOT NULL
    GROUP BY d.customer_key, d.customer_full_name, d.customer_country
)
SELECT customer_key, customer_full_name, customer_country,
       CAST(rev_c AS DOUBLE) / 100 AS total_spent,
       orders AS total_orders,
       CAST(sign(rev_c) * ((2 * abs(rev_c) + orders) // (2 * orders)) AS DOUBLE) / 100 AS avg_check,
       COUNT(*) OVER (PARTITION BY customer_country) AS country_customer_count,
       CAST(DENSE_RANK() OVER (ORDER BY rev_c DESC, orders DESC) AS INTEGER) AS customer_rank_by_spend
FROM customer_totals
