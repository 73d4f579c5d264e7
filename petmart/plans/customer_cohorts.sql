-- on staged sales with customer_dimension
-- Customers grouped by the month of their first purchase, followed month by month.
, dated AS (
    SELECT d.customer_key,
           CAST(date_trunc('month', k.sale_date) AS DATE) AS month_start,
           CAST(ROUND(COALESCE(ROUND(CAST(k.sale_total_price AS DECIMAL(24, 6)), 2), 0) * 100) AS HUGEINT) AS cents
    FROM keyed k
    JOIN dim_customers d USING (customer_nk)
    WHERE k.sale_date IS NOT NULL
),
cohorts AS (
    SELECT customer_key, MIN(month_start) AS cohort_month FROM dated GROUP BY customer_key
),
sizes AS (
    SELECT cohort_month, COUNT(*) AS cohort_size FROM cohorts GROUP BY cohort_month
)
SELECT c.cohort_month,
       CAST(date_diff('month', c.cohort_month, s.month_start) AS INTEGER) AS months_since,
       z.cohort_size,
       COUNT(DISTINCT s.customer_key) AS active_customers,
       CAST(SUM(s.cents) AS DOUBLE) / 100 AS total_revenue
FROM dated s
JOIN cohorts c USING (customer_key)
JOIN sizes z USING (cohort_month)
GROUP BY c.cohort_month, 2, z.cohort_size
