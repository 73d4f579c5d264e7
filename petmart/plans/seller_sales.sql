-- on staged sales with seller_dimension
-- Per seller with dated sales: exact revenue, units, orders and a dense rank.
, seller_totals AS (
    SELECT d.seller_key, d.seller_full_name, d.seller_country,
           SUM(CAST(ROUND(COALESCE(ROUND(CAST(k.sale_total_price AS DECIMAL(24, 6)), 2), 0) * 100)
               AS HUGEINT)) AS rev_c,
           SUM(COALESCE(k.sale_quantity, 0)) AS units,
           COUNT(*) AS orders
    FROM keyed k
    JOIN dim_sellers d USING (seller_nk)
    WHERE k.sale_date IS NOT NULL
    GROUP BY d.seller_key, d.seller_full_name, d.seller_country
)
SELECT seller_key, seller_full_name, seller_country,
       CAST(rev_c AS DOUBLE) / 100 AS total_revenue,
       CAST(units AS BIGINT) AS total_units_sold,
       orders AS total_orders,
       CAST(DENSE_RANK() OVER (ORDER BY rev_c DESC, orders DESC) AS INTEGER) AS seller_rank_by_revenue
FROM seller_totals
