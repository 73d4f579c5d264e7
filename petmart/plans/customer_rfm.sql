-- on staged sales with customer_dimension
-- Recency against the latest sale date, order count and exact spend per customer.
, dated AS (
    SELECT d.customer_key, k.sale_date,
           CAST(ROUND(COALESCE(ROUND(CAST(k.sale_total_price AS DECIMAL(24, 6)), 2), 0) * 100) AS HUGEINT) AS cents
    FROM keyed k
    JOIN dim_customers d USING (customer_nk)
    WHERE k.sale_date IS NOT NULL
)
SELECT customer_key,
       MIN(sale_date) AS first_purchase,
       MAX(sale_date) AS last_purchase,
       CAST((SELECT MAX(sale_date) FROM dated) - MAX(sale_date) AS INTEGER) AS recency_days,
       COUNT(*) AS frequency,
       CAST(SUM(cents) AS DOUBLE) / 100 AS monetary
FROM dated
GROUP BY customer_key
