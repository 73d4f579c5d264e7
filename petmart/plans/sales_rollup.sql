-- on staged sales with store_dimension
-- Store revenue with city, country and overall subtotals, summed in exact cents.
, stores AS (
    SELECT d.store_country, d.store_city, d.store_key,
           SUM(CAST(ROUND(COALESCE(ROUND(CAST(k.sale_total_price AS DECIMAL(24, 6)), 2), 0) * 100) AS HUGEINT))
               AS rev_c,
           COUNT(*) AS orders
    FROM keyed k
    JOIN dim_stores d USING (store_nk)
    WHERE k.sale_date IS NOT NULL
    GROUP BY 1, 2, 3
),
levels AS (
    SELECT 'store' AS level, store_country, store_city, store_key, rev_c, orders FROM stores
    UNION ALL
    SELECT 'city', store_country, store_city, NULL, SUM(rev_c), SUM(orders) FROM stores GROUP BY 2, 3
    UNION ALL
    SELECT 'country', store_country, NULL, NULL, SUM(rev_c), SUM(orders) FROM stores GROUP BY 2
    UNION ALL
    SELECT 'all', NULL, NULL, NULL, SUM(rev_c), SUM(orders) FROM stores
)
SELECT level, store_country, store_city, CAST(store_key AS INTEGER) AS store_key,
       CAST(rev_c AS DOUBLE) / 100 AS total_revenue, CAST(orders AS BIGINT) AS total_orders
FROM levels
