-- Staged sales: raw text cleaned (spaces trimmed at both ends, empty text as NULL)
-- and typed; then the five natural keys (SHA-256 of the parts joined by '||',
-- NULL parts as empty text) and the yyyymmdd date key.
WITH staged AS (
    SELECT
        CAST(source_row_id AS BIGINT) AS source_row_id,
        CASE WHEN regexp_matches(NULLIF(TRIM(id, ' '), ''), '^[+-]?[0-9]+$') THEN TRY_CAST(NULLIF(TRIM(id, ' '), '') AS INTEGER) END AS raw_id,
        NULLIF(TRIM(customer_first_name, ' '), '') AS customer_first_name,
        NULLIF(TRIM(customer_last_name, ' '), '') AS customer_last_name,
        CASE WHEN regexp_matches(NULLIF(TRIM(customer_age, ' '), ''), '^[+-]?[0-9]+$') THEN TRY_CAST(NULLIF(TRIM(customer_age, ' '), '') AS INTEGER) END AS customer_age,
        NULLIF(TRIM(customer_email, ' '), '') AS customer_email,
        NULLIF(TRIM(customer_country, ' '), '') AS customer_country,
        NULLIF(TRIM(customer_postal_code, ' '), '') AS customer_postal_code,
        NULLIF(TRIM(customer_pet_type, ' '), '') AS customer_pet_type,
        NULLIF(TRIM(customer_pet_name, ' '), '') AS customer_pet_name,
        NULLIF(TRIM(customer_pet_breed, ' '), '') AS customer_pet_breed,
        NULLIF(TRIM(seller_first_name, ' '), '') AS seller_first_name,
        NULLIF(TRIM(seller_last_name, ' '), '') AS seller_last_name,
        NULLIF(TRIM(seller_email, ' '), '') AS seller_email,
        NULLIF(TRIM(seller_country, ' '), '') AS seller_country,
        NULLIF(TRIM(seller_postal_code, ' '), '') AS seller_postal_code,
        NULLIF(TRIM(product_name, ' '), '') AS product_name,
        NULLIF(TRIM(product_category, ' '), '') AS product_category,
        CASE WHEN regexp_matches(NULLIF(TRIM(product_price, ' '), ''), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(NULLIF(TRIM(product_price, ' '), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(TRIM(product_price, ' '), '') AS DOUBLE) END AS product_price,
        CASE WHEN regexp_matches(NULLIF(TRIM(product_quantity, ' '), ''), '^[+-]?[0-9]+$') THEN TRY_CAST(NULLIF(TRIM(product_quantity, ' '), '') AS INTEGER) END AS product_available_quantity,
        CASE WHEN regexp_matches(NULLIF(TRIM(sale_date, ' '), ''), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(TRY_STRPTIME(NULLIF(TRIM(sale_date, ' '), ''), '%m/%d/%Y') AS DATE) END AS sale_date,
        CASE WHEN regexp_matches(NULLIF(TRIM(sale_quantity, ' '), ''), '^[+-]?[0-9]+$') THEN TRY_CAST(NULLIF(TRIM(sale_quantity, ' '), '') AS INTEGER) END AS sale_quantity,
        CASE WHEN regexp_matches(NULLIF(TRIM(sale_total_price, ' '), ''), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(NULLIF(TRIM(sale_total_price, ' '), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(TRIM(sale_total_price, ' '), '') AS DOUBLE) END AS sale_total_price,
        NULLIF(TRIM(store_name, ' '), '') AS store_name,
        NULLIF(TRIM(store_location, ' '), '') AS store_location,
        NULLIF(TRIM(store_city, ' '), '') AS store_city,
        NULLIF(TRIM(store_state, ' '), '') AS store_state,
        NULLIF(TRIM(store_country, ' '), '') AS store_country,
        NULLIF(TRIM(store_phone, ' '), '') AS store_phone,
        NULLIF(TRIM(store_email, ' '), '') AS store_email,
        NULLIF(TRIM(pet_category, ' '), '') AS pet_category,
        CASE WHEN regexp_matches(NULLIF(TRIM(product_weight, ' '), ''), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(NULLIF(TRIM(product_weight, ' '), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(TRIM(product_weight, ' '), '') AS DOUBLE) END AS product_weight,
        NULLIF(TRIM(product_color, ' '), '') AS product_color,
        NULLIF(TRIM(product_size, ' '), '') AS product_size,
        NULLIF(TRIM(product_brand, ' '), '') AS product_brand,
        NULLIF(TRIM(product_material, ' '), '') AS product_material,
        NULLIF(TRIM(product_description, ' '), '') AS product_description,
        CASE WHEN regexp_matches(NULLIF(TRIM(product_rating, ' '), ''), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(NULLIF(TRIM(product_rating, ' '), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(TRIM(product_rating, ' '), '') AS DOUBLE) END AS product_rating,
        CASE WHEN regexp_matches(NULLIF(TRIM(product_reviews, ' '), ''), '^[+-]?[0-9]+$') THEN TRY_CAST(NULLIF(TRIM(product_reviews, ' '), '') AS INTEGER) END AS product_reviews,
        CASE WHEN regexp_matches(NULLIF(TRIM(product_release_date, ' '), ''), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(TRY_STRPTIME(NULLIF(TRIM(product_release_date, ' '), ''), '%m/%d/%Y') AS DATE) END AS product_release_date,
        CASE WHEN regexp_matches(NULLIF(TRIM(product_expiry_date, ' '), ''), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(TRY_STRPTIME(NULLIF(TRIM(product_expiry_date, ' '), ''), '%m/%d/%Y') AS DATE) END AS product_expiry_date,
        NULLIF(TRIM(supplier_name, ' '), '') AS supplier_name,
        NULLIF(TRIM(supplier_contact, ' '), '') AS supplier_contact,
        NULLIF(TRIM(supplier_email, ' '), '') AS supplier_email,
        NULLIF(TRIM(supplier_phone, ' '), '') AS supplier_phone,
        NULLIF(TRIM(supplier_address, ' '), '') AS supplier_address,
        NULLIF(TRIM(supplier_city, ' '), '') AS supplier_city,
        NULLIF(TRIM(supplier_country, ' '), '') AS supplier_country
    FROM mock_data
),
keyed AS (
    SELECT
        *,
        sha256(concat_ws('||', COALESCE(customer_email, ''), COALESCE(customer_first_name, ''), COALESCE(customer_last_name, ''))) AS customer_nk,
        sha256(concat_ws('||', COALESCE(seller_email, ''), COALESCE(seller_first_name, ''), COALESCE(seller_last_name, ''))) AS seller_nk,
        sha256(concat_ws('||', COALESCE(supplier_email, ''), COALESCE(supplier_name, ''), COALESCE(supplier_phone, ''))) AS supplier_nk,
        sha256(concat_ws('||', COALESCE(store_name, ''), COALESCE(store_email, ''), COALESCE(store_phone, ''), COALESCE(store_city, ''), COALESCE(store_country, ''), COALESCE(store_location, ''), COALESCE(store_state, ''))) AS store_nk,
        sha256(concat_ws('||', COALESCE(product_name, ''), COALESCE(product_category, ''), COALESCE(product_brand, ''))) AS product_nk,
        CAST(strftime(sale_date, '%Y%m%d') AS INTEGER) AS date_key
    FROM staged
)
