-- on staged sales with customer_dimension, supplier_dimension, store_dimension, product_dimension
-- Each dated sale with product, customer, store, supplier and calendar attributes.
SELECT CAST(k.source_row_id AS BIGINT) AS sale_key, k.sale_date,
       COALESCE(k.sale_quantity, 0) AS sale_quantity,
       CAST(COALESCE(ROUND(CAST(k.sale_total_price AS DECIMAL(24, 6)), 2), 0) AS DOUBLE) AS sale_total_price,
       CAST(COALESCE(ROUND(CAST(k.product_price AS DECIMAL(24, 6)), 2), 0) AS DOUBLE) AS product_unit_price,
       1 AS order_count,
       p.product_key, p.product_name, p.product_category, p.product_brand, p.product_color, p.product_size,
       p.product_rating, p.product_reviews, p.product_price,
       c.customer_key, c.customer_full_name, c.customer_country,
       st.store_key, st.store_name, st.store_city, st.store_country,
       su.supplier_key, su.supplier_name, su.supplier_country,
       CAST(year(k.sale_date) AS INTEGER) AS calendar_year,
       CAST(month(k.sale_date) AS INTEGER) AS calendar_month,
       CAST(date_trunc('month', k.sale_date) AS DATE) AS month_start
FROM keyed k
JOIN dim_customers c USING (customer_nk)
JOIN dim_suppliers su USING (supplier_nk)
JOIN dim_stores st USING (store_nk)
JOIN dim_products p USING (product_nk)
WHERE k.sale_date IS NOT NULL
