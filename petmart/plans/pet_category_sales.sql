-- on staged sales with customer_dimension, product_dimension
-- Dated sales by the buyer's pet type (customer dimension) and the
-- product's animal group (product dimension).
SELECT c.customer_pet_type, p.pet_category,
       CAST(SUM(CAST(ROUND(COALESCE(ROUND(CAST(k.sale_total_price AS DECIMAL(24, 6)), 2), 0) * 100) AS HUGEINT))
            AS DOUBLE) / 100 AS total_revenue,
       CAST(SUM(COALESCE(k.sale_quantity, 0)) AS BIGINT) AS total_units_sold,
       COUNT(*) AS total_orders
FROM keyed k
JOIN dim_customers c USING (customer_nk)
JOIN dim_products p USING (product_nk)
WHERE k.sale_date IS NOT NULL
GROUP BY 1, 2
