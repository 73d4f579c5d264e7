-- on staged sales with product_dimension, supplier_dimension
-- Per supplier with dated sales: exact revenue, units, orders, the mean
-- dimension price of the distinct products it sold, its country's revenue
-- and a dense rank.
, sold AS (
    SELECT s.supplier_key, s.supplier_name, s.supplier_country, p.product_key,
           p.product_price AS dim_price, k.sale_quantity,
           CAST(ROUND(COALESCE(ROUND(CAST(k.sale_total_price AS DECIMAL(24, 6)), 2), 0) * 100)
               AS HUGEINT) AS cents
    FROM keyed k
    JOIN dim_suppliers s USING (supplier_nk)
    JOIN dim_products p USING (product_nk)
    WHERE k.sale_date IS NOT NULL
),
supplier_prices AS (
    SELECT supplier_key, SUM(price_c) AS price_c, COUNT(price_c) AS price_n
    FROM (SELECT DISTINCT supplier_key, product_key,
                 CAST(ROUND(dim_price * 100) AS HUGEINT) AS price_c
          FROM sold) AS products
    GROUP BY supplier_key
),
supplier_totals AS (
    SELECT supplier_key, supplier_name, supplier_country,
           SUM(cents) AS rev_c,
           SUM(COALESCE(sale_quantity, 0)) AS units,
           COUNT(*) AS orders
    FROM sold
    GROUP BY supplier_key, supplier_name, supplier_country
)
SELECT t.supplier_key, t.supplier_name, t.supplier_country,
       CAST(t.rev_c AS DOUBLE) / 100 AS total_revenue,
       CAST(t.units AS BIGINT) AS total_units_sold,
       t.orders AS total_orders,
       CASE WHEN p.price_n > 0 THEN CAST(sign(p.price_c) * ((2 * abs(p.price_c) + p.price_n)
            // (2 * p.price_n)) AS DOUBLE) / 100 END AS avg_product_price,
       CAST(SUM(t.rev_c) OVER (PARTITION BY t.supplier_country) AS DOUBLE) / 100 AS supplier_country_revenue,
       CAST(DENSE_RANK() OVER (ORDER BY t.rev_c DESC, t.orders DESC) AS INTEGER) AS supplier_rank_by_revenue
FROM supplier_totals t
LEFT JOIN supplier_prices p USING (supplier_key)
