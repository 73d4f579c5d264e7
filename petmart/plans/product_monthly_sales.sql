-- on staged sales with product_dimension
SELECT p.product_key,
       CAST(date_trunc('month', k.sale_date) AS DATE) AS month_start,
       CAST(SUM(COALESCE(k.sale_quantity, 0)) AS BIGINT) AS total_units_sold,
       CAST(SUM(CAST(ROUND(COALESCE(ROUND(CAST(k.sale_total_price AS DECIMAL(24, 6)), 2), 0) * 100) AS HUGEINT))
            AS DOUBLE) / 100 AS total_revenue,
       COUNT(*) AS total_orders
FROM keyed k
JOIN dim_products p USING (product_nk)
WHERE k.sale_date IS NOT NULL
GROUP BY 1, 2
