-- Per raw column: missing, blank, padded and unparseable values, and distinct trimmed values.
SELECT 'id' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE id IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE trim(id, ' ') = '') AS blank_count,
       COUNT(*) FILTER (WHERE NOT trim(id, ' ') = '' AND id <> trim(id, ' ')) AS padded_count,
       COUNT(*) FILTER (WHERE NOT trim(id, ' ') = '' AND NOT (regexp_matches(trim(id, ' '), '^[+-]?[0-9]+$') AND TRY_CAST(trim(id, ' ') AS INTEGER) IS NOT NULL)) AS invalid_count,
       COUNT(DISTINCT CASE WHEN NOT trim(id, ' ') = '' THEN trim(id, ' ') END) AS distinct_count
FROM mock_data
UNION ALL
SELECT 'customer_first_name' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE customer_first_name IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE trim(customer_first_name, ' ') = '') AS blank_count,
       COUNT(*) FILTER (WHERE NOT trim(customer_first_name, ' ') = '' AND customer_first_name <> trim(customer_first_name, ' ')) AS padded_count,
       COUNT(*) FILTER (WHERE NOT trim(customer_first_name, ' ') = '' AND false) AS invalid_count,
       COUNT(DISTINCT CASE WHEN NOT trim(customer_first_name, ' ') = '' THEN trim(customer_first_name, ' ') END) AS distinct_count
FROM mock_data
UNION ALL
SELECT 'customer_last_name' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE customer_last_name IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE trim(customer_last_name, ' ') = '') AS blank_count,
       COUNT(*) FILTER (WHERE NOT trim(customer_last_name, ' ') = '' AND customer_last_name <> trim(customer_last_name, ' ')) AS padded_count,
       COUNT(*) FILTER (WHERE NOT trim(customer_last_name, ' ') = '' AND false) AS invalid_count,
       COUNT(DISTINCT CASE WHEN NOT trim(customer_last_name, ' ') = '' THEN trim(customer_last_name, ' ') END) AS distinct_count
FROM mock_data
UNION ALL
SELECT 'customer_age' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE customer_age IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE trim(customer_age, ' ') = '') AS blank_count,
       COUNT(*) FILTER (WHERE NOT trim(customer_age, ' ') = '' AND customer_age <> trim(customer_age, ' ')) AS padded_count,
       COUNT(*) FILTER (WHERE NOT trim(customer_age, ' ') = '' AND NOT (regexp_matches(trim(customer_age, ' '), '^[+-]?[0-9]+$') AND TRY_CAST(trim(customer_age, ' ') AS INTEGER) IS NOT NULL)) AS invalid_count,
       COUNT(DISTINCT CASE WHEN NOT trim(customer_age, ' ') = '' THEN trim(customer_age, ' ') END) AS distinct_count
FROM mock_data
UNION ALL
SELECT 'customer_email' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE customer_email IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE trim(customer_email, ' ') = '') AS blank_count,
       COUNT(*) FILTER (WHERE NOT trim(customer_email, ' ') = '' AND customer_email <> trim(customer_email, ' ')) AS padded_count,
       COUNT(*) FILTER (WHERE NOT trim(customer_email, ' ') = '' AND false) AS invalid_count,
       COUNT(DISTINCT CASE WHEN NOT trim(customer_email, ' ') = '' THEN trim(customer_email, ' ') END) AS distinct_count
FROM mock_data
UNION ALL
SELECT 'customer_country' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE customer_country IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE trim(customer_country, ' ') = '') AS blank_count,
       COUNT(*) FILTER (WHERE NOT trim(customer_country, ' ') = '' AND customer_country <> trim(customer_country, ' ')) AS padded_count,
       COUNT(*) FILTER (WHERE NOT trim(customer_country, ' ') = '' AND false) AS invalid_count,
       COUNT(DISTINCT CASE WHEN NOT trim(customer_country, ' ') = '' THEN trim(customer_country, ' ') END) AS distinct_count
FROM mock_data
UNION ALL
SELECT 'customer_postal_code' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE customer_postal_code IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE trim(customer_postal_code, ' ') = '') AS blank_count,
       COUNT(*) FILTER (WHERE NOT trim(customer_postal_code, ' ') = '' AND customer_postal_code <> trim(customer_postal_code, ' ')) AS padded_count,
       COUNT(*) FILTER (WHERE NOT trim(customer_postal_code, ' ') = '' AND false) AS invalid_count,
       COUNT(DISTINCT CASE WHEN NOT trim(customer_postal_code, ' ') = '' THEN trim(customer_postal_code, ' ') END) AS distinct_count
FROM mock_data
UNION ALL
SELECT 'customer_pet_type' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE customer_pet_type IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE trim(customer_pet_type, ' ') = '') AS blank_count,
       COUNT(*) FILTER (WHERE NOT trim(customer_pet_type, ' ') = '' AND customer_pet_type <> trim(customer_pet_type, ' ')) AS padded_count,
       COUNT(*) FILTER (WHERE NOT trim(customer_pet_type, ' ') = '' AND false) AS invalid_count,
       COUNT(DISTINCT CASE WHEN NOT trim(customer_pet_type, ' ') = '' THEN trim(customer_pet_type, ' ') END) AS distinct_count
FROM mock_data
UNION ALL
SELECT 'customer_pet_name' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE customer_pet_name IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE trim(customer_pet_name, ' ') = '') AS blank_count,
       COUNT(*) FILTER (WHERE NOT trim(customer_pet_name, ' ') = '' AND customer_pet_name <> trim(customer_pet_name, ' ')) AS padded_count,
       COUNT(*) FILTER (WHERE NOT trim(customer_pet_name, ' ') = '' AND false) AS invalid_count,
       COUNT(DISTINCT CASE WHEN NOT trim(customer_pet_name, ' ') = '' THEN trim(customer_pet_name, ' ') END) AS distinct_count
FROM mock_data
UNION ALL
SELECT 'customer_pet_breed' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE customer_pet_breed IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE trim(customer_pet_breed, ' ') = '') AS blank_count,
       COUNT(*) FILTER (WHERE NOT trim(customer_pet_breed, ' ') = '' AND customer_pet_breed <> trim(customer_pet_breed, ' ')) AS padded_count,
       COUNT(*) FILTER (WHERE NOT trim(customer_pet_breed, ' ') = '' AND false) AS invalid_count,
       COUNT(DISTINCT CASE WHEN NOT trim(customer_pet_breed, ' ') = '' THEN trim(customer_pet_breed, ' ') END) AS distinct_count
FROM mock_data
UNION ALL
SELECT 'seller_first_name' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE seller_first_name IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE trim(seller_first_name, ' ') = '') AS blank_count,
       COUNT(*) FILTER (WHERE NOT trim(seller_first_name, ' ') = '' AND seller_first_name <> trim(seller_first_name, ' ')) AS padded_count,
       COUNT(*) FILTER (WHERE NOT trim(seller_first_name, ' ') = '' AND false) AS invalid_count,
       COUNT(DISTINCT CASE WHEN NOT trim(seller_first_name, ' ') = '' THEN trim(seller_first_name, ' ') END) AS distinct_count
FROM mock_data
UNION ALL
SELECT 'seller_last_name' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE seller_last_name IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE trim(seller_last_name, ' ') = '') AS blank_count,
       COUNT(*) FILTER (WHERE NOT trim(seller_last_name, ' ') = '' AND seller_last_name <> trim(seller_last_name, ' ')) AS padded_count,
       COUNT(*) FILTER (WHERE NOT trim(seller_last_name, ' ') = '' AND false) AS invalid_count,
       COUNT(DISTINCT CASE WHEN NOT trim(seller_last_name, ' ') = '' THEN trim(seller_last_name, ' ') END) AS distinct_count
FROM mock_data
UNION ALL
SELECT 'seller_email' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE seller_email IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE trim(seller_email, ' ') = '') AS blank_count,
       COUNT(*) FILTER (WHERE NOT trim(seller_email, ' ') = '' AND seller_email <> trim(seller_email, ' ')) AS padded_count,
       COUNT(*) FILTER (WHERE NOT trim(seller_email, ' ') = '' AND false) AS invalid_count,
       COUNT(DISTINCT CASE WHEN NOT trim(seller_email, ' ') = '' THEN trim(seller_email, ' ') END) AS distinct_count
FROM mock_data
UNION ALL
SELECT 'seller_country' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE seller_country IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE trim(seller_country, ' ') = '') AS blank_count,
       COUNT(*) FILTER (WHERE NOT trim(seller_country, ' ') = '' AND seller_country <> trim(seller_country, ' ')) AS padded_count,
       COUNT(*) FILTER (WHERE NOT trim(seller_country, ' ') = '' AND false) AS invalid_count,
       COUNT(DISTINCT CASE WHEN NOT trim(seller_country, ' ') = '' THEN trim(seller_country, ' ') END) AS distinct_count
FROM mock_data
UNION ALL
SELECT 'seller_postal_code' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE seller_postal_code IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE trim(seller_postal_code, ' ') = '') AS blank_count,
       COUNT(*) FILTER (WHERE NOT trim(seller_postal_code, ' ') = '' AND seller_postal_code <> trim(seller_postal_code, ' ')) AS padded_count,
       COUNT(*) FILTER (WHERE NOT trim(seller_postal_code, ' ') = '' AND false) AS invalid_count,
       COUNT(DISTINCT CASE WHEN NOT trim(seller_postal_code, ' ') = '' THEN trim(seller_postal_code, ' ') END) AS distinct_count
FROM mock_data
UNION ALL
SELECT 'product_name' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE product_name IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE trim(product_name, ' ') = '') AS blank_count,
       COUNT(*) FILTER (WHERE NOT trim(product_name, ' ') = '' AND product_name <> trim(product_name, ' ')) AS padded_count,
       COUNT(*) FILTER (WHERE NOT trim(product_name, ' ') = '' AND false) AS invalid_count,
       COUNT(DISTINCT CASE WHEN NOT trim(product_name, ' ') = '' THEN trim(product_name, ' ') END) AS distinct_count
FROM mock_data
UNION ALL
SELECT 'product_category' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE product_category IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE trim(product_category, ' ') = '') AS blank_count,
       COUNT(*) FILTER (WHERE NOT trim(product_category, ' ') = '' AND product_category <> trim(product_category, ' ')) AS padded_count,
       COUNT(*) FILTER (WHERE NOT trim(product_category, ' ') = '' AND false) AS invalid_count,
       COUNT(DISTINCT CASE WHEN NOT trim(product_category, ' ') = '' THEN trim(product_category, ' ') END) AS distinct_count
FROM mock_data
UNION ALL
SELECT 'product_price' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE product_price IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE trim(product_price, ' ') = '') AS blank_count,
       COUNT(*) FILTER (WHERE NOT trim(product_price, ' ') = '' AND product_price <> trim(product_price, ' ')) AS padded_count,
       COUNT(*) FILTER (WHERE NOT trim(product_price, ' ') = '' AND NOT (regexp_matches(trim(product_price, ' '), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') AND COALESCE(isfinite(TRY_CAST(trim(product_price, ' ') AS DOUBLE)), false))) AS invalid_count,
       COUNT(DISTINCT CASE WHEN NOT trim(product_price, ' ') = '' THEN trim(product_price, ' ') END) AS distinct_count
FROM mock_data
UNION ALL
SELECT 'product_quantity' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE product_quantity IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE trim(product_quantity, ' ') = '') AS blank_count,
       COUNT(*) FILTER (WHERE NOT trim(product_quantity, ' ') = '' AND product_quantity <> trim(product_quantity, ' ')) AS padded_count,
       COUNT(*) FILTER (WHERE NOT trim(product_quantity, ' ') = '' AND NOT (regexp_matches(trim(product_quantity, ' '), '^[+-]?[0-9]+$') AND TRY_CAST(trim(product_quantity, ' ') AS INTEGER) IS NOT NULL)) AS invalid_count,
       COUNT(DISTINCT CASE WHEN NOT trim(product_quantity, ' ') = '' THEN trim(product_quantity, ' ') END) AS distinct_count
FROM mock_data
UNION ALL
SELECT 'sale_date' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE sale_date IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE trim(sale_date, ' ') = '') AS blank_count,
       COUNT(*) FILTER (WHERE NOT trim(sale_date, ' ') = '' AND sale_date <> trim(sale_date, ' ')) AS padded_count,
       COUNT(*) FILTER (WHERE NOT trim(sale_date, ' ') = '' AND NOT (regexp_matches(trim(sale_date, ' '), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') AND TRY_STRPTIME(trim(sale_date, ' '), '%m/%d/%Y') IS NOT NULL)) AS invalid_count,
       COUNT(DISTINCT CASE WHEN NOT trim(sale_date, ' ') = '' THEN trim(sale_date, ' ') END) AS distinct_count
FROM mock_data
UNION ALL
SELECT 'sale_customer_id' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE sale_customer_id IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE trim(sale_customer_id, ' ') = '') AS blank_count,
       COUNT(*) FILTER (WHERE NOT trim(sale_customer_id, ' ') = '' AND sale_customer_id <> trim(sale_customer_id, ' ')) AS padded_count,
       COUNT(*) FILTER (WHERE NOT trim(sale_customer_id, ' ') = '' AND false) AS invalid_count,
       COUNT(DISTINCT CASE WHEN NOT trim(sale_customer_id, ' ') = '' THEN trim(sale_customer_id, ' ') END) AS distinct_count
FROM mock_data
UNION ALL
SELECT 'sale_seller_id' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE sale_seller_id IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE trim(sale_seller_id, ' ') = '') AS blank_count,
       COUNT(*) FILTER (WHERE NOT trim(sale_seller_id, ' ') = '' AND sale_seller_id <> trim(sale_seller_id, ' ')) AS padded_count,
       COUNT(*) FILTER (WHERE NOT trim(sale_seller_id, ' ') = '' AND false) AS invalid_count,
       COUNT(DISTINCT CASE WHEN NOT trim(sale_seller_id, ' ') = '' THEN trim(sale_seller_id, ' ') END) AS distinct_count
FROM mock_data
UNION ALL
SELECT 'sale_product_id' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE sale_product_id IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE trim(sale_product_id, ' ') = '') AS blank_count,
       COUNT(*) FILTER (WHERE NOT trim(sale_product_id, ' ') = '' AND sale_product_id <> trim(sale_product_id, ' ')) AS padded_count,
       COUNT(*) FILTER (WHERE NOT trim(sale_product_id, ' ') = '' AND false) AS invalid_count,
       COUNT(DISTINCT CASE WHEN NOT trim(sale_product_id, ' ') = '' THEN trim(sale_product_id, ' ') END) AS distinct_count
FROM mock_data
UNION ALL
SELECT 'sale_quantity' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE sale_quantity IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE trim(sale_quantity, ' ') = '') AS blank_count,
       COUNT(*) FILTER (WHERE NOT trim(sale_quantity, ' ') = '' AND sale_quantity <> trim(sale_quantity, ' ')) AS padded_count,
       COUNT(*) FILTER (WHERE NOT trim(sale_quantity, ' ') = '' AND NOT (regexp_matches(trim(sale_quantity, ' '), '^[+-]?[0-9]+$') AND TRY_CAST(trim(sale_quantity, ' ') AS INTEGER) IS NOT NULL)) AS invalid_count,
       COUNT(DISTINCT CASE WHEN NOT trim(sale_quantity, ' ') = '' THEN trim(sale_quantity, ' ') END) AS distinct_count
FROM mock_data
UNION ALL
SELECT 'sale_total_price' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE sale_total_price IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE trim(sale_total_price, ' ') = '') AS blank_count,
       COUNT(*) FILTER (WHERE NOT trim(sale_total_price, ' ') = '' AND sale_total_price <> trim(sale_total_price, ' ')) AS padded_count,
       COUNT(*) FILTER (WHERE NOT trim(sale_total_price, ' ') = '' AND NOT (regexp_matches(trim(sale_total_price, ' '), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') AND COALESCE(isfinite(TRY_CAST(trim(sale_total_price, ' ') AS DOUBLE)), false))) AS invalid_count,
       COUNT(DISTINCT CASE WHEN NOT trim(sale_total_price, ' ') = '' THEN trim(sale_total_price, ' ') END) AS distinct_count
FROM mock_data
UNION ALL
SELECT 'store_name' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE store_name IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE trim(store_name, ' ') = '') AS blank_count,
       COUNT(*) FILTER (WHERE NOT trim(store_name, ' ') = '' AND store_name <> trim(store_name, ' ')) AS padded_count,
       COUNT(*) FILTER (WHERE NOT trim(store_name, ' ') = '' AND false) AS invalid_count,
       COUNT(DISTINCT CASE WHEN NOT trim(store_name, ' ') = '' THEN trim(store_name, ' ') END) AS distinct_count
FROM mock_data
UNION ALL
SELECT 'store_location' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE store_location IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE trim(store_location, ' ') = '') AS blank_count,
       COUNT(*) FILTER (WHERE NOT trim(store_location, ' ') = '' AND store_location <> trim(store_location, ' ')) AS padded_count,
       COUNT(*) FILTER (WHERE NOT trim(store_location, ' ') = '' AND false) AS invalid_count,
       COUNT(DISTINCT CASE WHEN NOT trim(store_location, ' ') = '' THEN trim(store_location, ' ') END) AS distinct_count
FROM mock_data
UNION ALL
SELECT 'store_city' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE store_city IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE trim(store_city, ' ') = '') AS blank_count,
       COUNT(*) FILTER (WHERE NOT trim(store_city, ' ') = '' AND store_city <> trim(store_city, ' ')) AS padded_count,
       COUNT(*) FILTER (WHERE NOT trim(store_city, ' ') = '' AND false) AS invalid_count,
       COUNT(DISTINCT CASE WHEN NOT trim(store_city, ' ') = '' THEN trim(store_city, ' ') END) AS distinct_count
FROM mock_data
UNION ALL
SELECT 'store_state' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE store_state IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE trim(store_state, ' ') = '') AS blank_count,
       COUNT(*) FILTER (WHERE NOT trim(store_state, ' ') = '' AND store_state <> trim(store_state, ' ')) AS padded_count,
       COUNT(*) FILTER (WHERE NOT trim(store_state, ' ') = '' AND false) AS invalid_count,
       COUNT(DISTINCT CASE WHEN NOT trim(store_state, ' ') = '' THEN trim(store_state, ' ') END) AS distinct_count
FROM mock_data
UNION ALL
SELECT 'store_country' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE store_country IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE trim(store_country, ' ') = '') AS blank_count,
       COUNT(*) FILTER (WHERE NOT trim(store_country, ' ') = '' AND store_country <> trim(store_country, ' ')) AS padded_count,
       COUNT(*) FILTER (WHERE NOT trim(store_country, ' ') = '' AND false) AS invalid_count,
       COUNT(DISTINCT CASE WHEN NOT trim(store_country, ' ') = '' THEN trim(store_country, ' ') END) AS distinct_count
FROM mock_data
UNION ALL
SELECT 'store_phone' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE store_phone IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE trim(store_phone, ' ') = '') AS blank_count,
       COUNT(*) FILTER (WHERE NOT trim(store_phone, ' ') = '' AND store_phone <> trim(store_phone, ' ')) AS padded_count,
       COUNT(*) FILTER (WHERE NOT trim(store_phone, ' ') = '' AND false) AS invalid_count,
       COUNT(DISTINCT CASE WHEN NOT trim(store_phone, ' ') = '' THEN trim(store_phone, ' ') END) AS distinct_count
FROM mock_data
UNION ALL
SELECT 'store_email' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE store_email IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE trim(store_email, ' ') = '') AS blank_count,
       COUNT(*) FILTER (WHERE NOT trim(store_email, ' ') = '' AND store_email <> trim(store_email, ' ')) AS padded_count,
       COUNT(*) FILTER (WHERE NOT trim(store_email, ' ') = '' AND false) AS invalid_count,
       COUNT(DISTINCT CASE WHEN NOT trim(store_email, ' ') = '' THEN trim(store_email, ' ') END) AS distinct_count
FROM mock_data
UNION ALL
SELECT 'pet_category' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE pet_category IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE trim(pet_category, ' ') = '') AS blank_count,
       COUNT(*) FILTER (WHERE NOT trim(pet_category, ' ') = '' AND pet_category <> trim(pet_category, ' ')) AS padded_count,
       COUNT(*) FILTER (WHERE NOT trim(pet_category, ' ') = '' AND false) AS invalid_count,
       COUNT(DISTINCT CASE WHEN NOT trim(pet_category, ' ') = '' THEN trim(pet_category, ' ') END) AS distinct_count
FROM mock_data
UNION ALL
SELECT 'product_weight' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE product_weight IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE trim(product_weight, ' ') = '') AS blank_count,
       COUNT(*) FILTER (WHERE NOT trim(product_weight, ' ') = '' AND product_weight <> trim(product_weight, ' ')) AS padded_count,
       COUNT(*) FILTER (WHERE NOT trim(product_weight, ' ') = '' AND NOT (regexp_matches(trim(product_weight, ' '), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') AND COALESCE(isfinite(TRY_CAST(trim(product_weight, ' ') AS DOUBLE)), false))) AS invalid_count,
       COUNT(DISTINCT CASE WHEN NOT trim(product_weight, ' ') = '' THEN trim(product_weight, ' ') END) AS distinct_count
FROM mock_data
UNION ALL
SELECT 'product_color' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE product_color IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE trim(product_color, ' ') = '') AS blank_count,
       COUNT(*) FILTER (WHERE NOT trim(product_color, ' ') = '' AND product_color <> trim(product_color, ' ')) AS padded_count,
       COUNT(*) FILTER (WHERE NOT trim(product_color, ' ') = '' AND false) AS invalid_count,
       COUNT(DISTINCT CASE WHEN NOT trim(product_color, ' ') = '' THEN trim(product_color, ' ') END) AS distinct_count
FROM mock_data
UNION ALL
SELECT 'product_size' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE product_size IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE trim(product_size, ' ') = '') AS blank_count,
       COUNT(*) FILTER (WHERE NOT trim(product_size, ' ') = '' AND product_size <> trim(product_size, ' ')) AS padded_count,
       COUNT(*) FILTER (WHERE NOT trim(product_size, ' ') = '' AND false) AS invalid_count,
       COUNT(DISTINCT CASE WHEN NOT trim(product_size, ' ') = '' THEN trim(product_size, ' ') END) AS distinct_count
FROM mock_data
UNION ALL
SELECT 'product_brand' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE product_brand IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE trim(product_brand, ' ') = '') AS blank_count,
       COUNT(*) FILTER (WHERE NOT trim(product_brand, ' ') = '' AND product_brand <> trim(product_brand, ' ')) AS padded_count,
       COUNT(*) FILTER (WHERE NOT trim(product_brand, ' ') = '' AND false) AS invalid_count,
       COUNT(DISTINCT CASE WHEN NOT trim(product_brand, ' ') = '' THEN trim(product_brand, ' ') END) AS distinct_count
FROM mock_data
UNION ALL
SELECT 'product_material' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE product_material IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE trim(product_material, ' ') = '') AS blank_count,
       COUNT(*) FILTER (WHERE NOT trim(product_material, ' ') = '' AND product_material <> trim(product_material, ' ')) AS padded_count,
       COUNT(*) FILTER (WHERE NOT trim(product_material, ' ') = '' AND false) AS invalid_count,
       COUNT(DISTINCT CASE WHEN NOT trim(product_material, ' ') = '' THEN trim(product_material, ' ') END) AS distinct_count
FROM mock_data
UNION ALL
SELECT 'product_description' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE product_description IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE trim(product_description, ' ') = '') AS blank_count,
       COUNT(*) FILTER (WHERE NOT trim(product_description, ' ') = '' AND product_description <> trim(product_description, ' ')) AS padded_count,
       COUNT(*) FILTER (WHERE NOT trim(product_description, ' ') = '' AND false) AS invalid_count,
       COUNT(DISTINCT CASE WHEN NOT trim(product_description, ' ') = '' THEN trim(product_description, ' ') END) AS distinct_count
FROM mock_data
UNION ALL
SELECT 'product_rating' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE product_rating IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE trim(product_rating, ' ') = '') AS blank_count,
       COUNT(*) FILTER (WHERE NOT trim(product_rating, ' ') = '' AND product_rating <> trim(product_rating, ' ')) AS padded_count,
       COUNT(*) FILTER (WHERE NOT trim(product_rating, ' ') = '' AND NOT (regexp_matches(trim(product_rating, ' '), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') AND COALESCE(isfinite(TRY_CAST(trim(product_rating, ' ') AS DOUBLE)), false))) AS invalid_count,
       COUNT(DISTINCT CASE WHEN NOT trim(product_rating, ' ') = '' THEN trim(product_rating, ' ') END) AS distinct_count
FROM mock_data
UNION ALL
SELECT 'product_reviews' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE product_reviews IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE trim(product_reviews, ' ') = '') AS blank_count,
       COUNT(*) FILTER (WHERE NOT trim(product_reviews, ' ') = '' AND product_reviews <> trim(product_reviews, ' ')) AS padded_count,
       COUNT(*) FILTER (WHERE NOT trim(product_reviews, ' ') = '' AND NOT (regexp_matches(trim(product_reviews, ' '), '^[+-]?[0-9]+$') AND TRY_CAST(trim(product_reviews, ' ') AS INTEGER) IS NOT NULL)) AS invalid_count,
       COUNT(DISTINCT CASE WHEN NOT trim(product_reviews, ' ') = '' THEN trim(product_reviews, ' ') END) AS distinct_count
FROM mock_data
UNION ALL
SELECT 'product_release_date' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE product_release_date IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE trim(product_release_date, ' ') = '') AS blank_count,
       COUNT(*) FILTER (WHERE NOT trim(product_release_date, ' ') = '' AND product_release_date <> trim(product_release_date, ' ')) AS padded_count,
       COUNT(*) FILTER (WHERE NOT trim(product_release_date, ' ') = '' AND NOT (regexp_matches(trim(product_release_date, ' '), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') AND TRY_STRPTIME(trim(product_release_date, ' '), '%m/%d/%Y') IS NOT NULL)) AS invalid_count,
       COUNT(DISTINCT CASE WHEN NOT trim(product_release_date, ' ') = '' THEN trim(product_release_date, ' ') END) AS distinct_count
FROM mock_data
UNION ALL
SELECT 'product_expiry_date' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE product_expiry_date IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE trim(product_expiry_date, ' ') = '') AS blank_count,
       COUNT(*) FILTER (WHERE NOT trim(product_expiry_date, ' ') = '' AND product_expiry_date <> trim(product_expiry_date, ' ')) AS padded_count,
       COUNT(*) FILTER (WHERE NOT trim(product_expiry_date, ' ') = '' AND NOT (regexp_matches(trim(product_expiry_date, ' '), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') AND TRY_STRPTIME(trim(product_expiry_date, ' '), '%m/%d/%Y') IS NOT NULL)) AS invalid_count,
       COUNT(DISTINCT CASE WHEN NOT trim(product_expiry_date, ' ') = '' THEN trim(product_expiry_date, ' ') END) AS distinct_count
FROM mock_data
UNION ALL
SELECT 'supplier_name' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE supplier_name IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE trim(supplier_name, ' ') = '') AS blank_count,
       COUNT(*) FILTER (WHERE NOT trim(supplier_name, ' ') = '' AND supplier_name <> trim(supplier_name, ' ')) AS padded_count,
       COUNT(*) FILTER (WHERE NOT trim(supplier_name, ' ') = '' AND false) AS invalid_count,
       COUNT(DISTINCT CASE WHEN NOT trim(supplier_name, ' ') = '' THEN trim(supplier_name, ' ') END) AS distinct_count
FROM mock_data
UNION ALL
SELECT 'supplier_contact' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE supplier_contact IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE trim(supplier_contact, ' ') = '') AS blank_count,
       COUNT(*) FILTER (WHERE NOT trim(supplier_contact, ' ') = '' AND supplier_contact <> trim(supplier_contact, ' ')) AS padded_count,
       COUNT(*) FILTER (WHERE NOT trim(supplier_contact, ' ') = '' AND false) AS invalid_count,
       COUNT(DISTINCT CASE WHEN NOT trim(supplier_contact, ' ') = '' THEN trim(supplier_contact, ' ') END) AS distinct_count
FROM mock_data
UNION ALL
SELECT 'supplier_email' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE supplier_email IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE trim(supplier_email, ' ') = '') AS blank_count,
       COUNT(*) FILTER (WHERE NOT trim(supplier_email, ' ') = '' AND supplier_email <> trim(supplier_email, ' ')) AS padded_count,
       COUNT(*) FILTER (WHERE NOT trim(supplier_email, ' ') = '' AND false) AS invalid_count,
       COUNT(DISTINCT CASE WHEN NOT trim(supplier_email, ' ') = '' THEN trim(supplier_email, ' ') END) AS distinct_count
FROM mock_data
UNION ALL
SELECT 'supplier_phone' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE supplier_phone IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE trim(supplier_phone, ' ') = '') AS blank_count,
       COUNT(*) FILTER (WHERE NOT trim(supplier_phone, ' ') = '' AND supplier_phone <> trim(supplier_phone, ' ')) AS padded_count,
       COUNT(*) FILTER (WHERE NOT trim(supplier_phone, ' ') = '' AND false) AS invalid_count,
       COUNT(DISTINCT CASE WHEN NOT trim(supplier_phone, ' ') = '' THEN trim(supplier_phone, ' ') END) AS distinct_count
FROM mock_data
UNION ALL
SELECT 'supplier_address' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE supplier_address IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE trim(supplier_address, ' ') = '') AS blank_count,
       COUNT(*) FILTER (WHERE NOT trim(supplier_address, ' ') = '' AND supplier_address <> trim(supplier_address, ' ')) AS padded_count,
       COUNT(*) FILTER (WHERE NOT trim(supplier_address, ' ') = '' AND false) AS invalid_count,
       COUNT(DISTINCT CASE WHEN NOT trim(supplier_address, ' ') = '' THEN trim(supplier_address, ' ') END) AS distinct_count
FROM mock_data
UNION ALL
SELECT 'supplier_city' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE supplier_city IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE trim(supplier_city, ' ') = '') AS blank_count,
       COUNT(*) FILTER (WHERE NOT trim(supplier_city, ' ') = '' AND supplier_city <> trim(supplier_city, ' ')) AS padded_count,
       COUNT(*) FILTER (WHERE NOT trim(supplier_city, ' ') = '' AND false) AS invalid_count,
       COUNT(DISTINCT CASE WHEN NOT trim(supplier_city, ' ') = '' THEN trim(supplier_city, ' ') END) AS distinct_count
FROM mock_data
UNION ALL
SELECT 'supplier_country' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE supplier_country IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE trim(supplier_country, ' ') = '') AS blank_count,
       COUNT(*) FILTER (WHERE NOT trim(supplier_country, ' ') = '' AND supplier_country <> trim(supplier_country, ' ')) AS padded_count,
       COUNT(*) FILTER (WHERE NOT trim(supplier_country, ' ') = '' AND false) AS invalid_count,
       COUNT(DISTINCT CASE WHEN NOT trim(supplier_country, ' ') = '' THEN trim(supplier_country, ' ') END) AS distinct_count
FROM mock_data
