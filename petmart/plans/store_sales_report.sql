-- on staged sales with store_dimension
-- Per store with dated sales: exact revenue in cents, orders, average
-- ticket, revenue of the same (city, country) pair and a dense rank.
, store_totals AS (
    SELECT d.store_key, d.store_name, d.store_city, d.store_country,
           SUM(CAST(ROUND(COALESCE(ROUND(CAST(k.sale_total_price AS DECIMAL(24, 6)), 2), 0) * 100)
               AS HUGEINT)) AS rev_c,
           COUNT(*) AS orders
    FROM keyed k
    JOIN dim_stores d USING (store_nk)
    WHERE k.sale_date IS NOT NULL
    GROUP BY d.store_key, d.store_name, d.store_city, d.store_country
)
SELECT store_key, store_name, store_city, store_country,
       CAST(rev_c AS DOUBLE) / 100 AS total_revenue,
       orders AS total_orders,
       CAST(sign(rev_c) * ((2 * abs(rev_c) + orders) // (2 * orders)) AS DOUBLE) / 100 AS avg_check,
       CAST(SUM(rev_c) OVER (PARTITION BY store_city, store_country) AS DOUBLE) / 100 AS city_country_revenue,
       CAST(DENSE_RANK() OVER (ORDER BY rev_c DESC, orders DESC) AS INTEGER) AS store_rank_by_revenue
FROM store_totals
