-- on staged sales with product_dimension
-- Per product with dated sales: exact revenue in cents, units, orders, the
-- product's rating and reviews, its category's revenue and a dense rank by
-- units then revenue.
, product_totals AS (
    SELECT d.product_key, d.product_name, d.product_category, d.product_brand, d.product_color,
           d.product_size,
           SUM(CAST(ROUND(COALESCE(ROUND(CAST(k.sale_total_price AS DECIMAL(24, 6)), 2), 0) * 100)
               AS HUGEINT)) AS rev_c,
           SUM(COALESCE(k.sale_quantity, 0)) AS units,
           COUNT(*) AS orders,
           MAX(d.product_rating) AS avg_rating,
           MAX(d.product_reviews) AS total_reviews
    FROM keyed k
    JOIN dim_products d USING (product_nk)
    WHERE k.sale_date IS NOT NULL
    GROUP BY d.product_key, d.product_name, d.product_category, d.product_brand, d.product_color,
             d.product_size
)
SELECT product_key, product_name, product_category, product_brand, product_color, product_size,
       CAST(rev_c AS DOUBLE) / 100 AS total_revenue,
       CAST(units AS BIGINT) AS total_units_sold,
       orders AS total_orders,
       avg_rating,
       CAST(total_reviews AS BIGINT) AS total_reviews,
       CAST(SUM(rev_c) OVER (PARTITION BY product_category) AS DOUBLE) / 100 AS category_revenue,
       CAST(DENSE_RANK() OVER (ORDER BY units DESC, rev_c DESC) AS INTEGER) AS product_rank_by_units
FROM product_totals
