-- on staged sales with customer_dimension, seller_dimension, supplier_dimension, store_dimension, product_dimension
-- One row per raw row: surrogate keys looked up by natural key, measures
-- defaulted to zero and money rounded half up to cents.
SELECT CAST(k.source_row_id AS BIGINT) AS sale_key,
       k.raw_id AS source_sale_id,
       k.date_key,
       k.sale_date,
       c.customer_key, se.seller_key, su.supplier_key, st.store_key, p.product_key,
       COALESCE(k.sale_quantity, 0) AS sale_quantity,
       CAST(COALESCE(ROUND(CAST(k.sale_total_price AS DECIMAL(24, 6)), 2), 0) AS DOUBLE) AS sale_total_price,
       CAST(COALESCE(ROUND(CAST(k.product_price AS DECIMAL(24, 6)), 2), 0) AS DOUBLE) AS product_unit_price,
       1 AS order_count
FROM keyed k
JOIN dim_customers c USING (customer_nk)
JOIN dim_sellers se USING (seller_nk)
JOIN dim_suppliers su USING (supplier_nk)
JOIN dim_stores st USING (store_nk)
JOIN dim_products p USING (product_nk)
