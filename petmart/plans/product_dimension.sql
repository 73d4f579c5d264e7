-- One row per product natural key. Means are exact over micro-units and
-- rounded half up to cents with integer arithmetic; each "first" attribute
-- comes from the smallest row id where it is present.
, product_members AS (
    SELECT product_nk,
           ANY_VALUE(product_name) AS product_name,
           ANY_VALUE(product_category) AS product_category,
           ANY_VALUE(product_brand) AS product_brand,
           SUM(CAST(ROUND(CAST(product_price AS DECIMAL(24, 6)) * 1000000) AS HUGEINT)) AS price_s,
           COUNT(product_price) AS price_n,
           SUM(CAST(ROUND(CAST(product_weight AS DECIMAL(24, 6)) * 1000000) AS HUGEINT)) AS weight_s,
           COUNT(product_weight) AS weight_n,
           SUM(CAST(ROUND(CAST(product_rating AS DECIMAL(24, 6)) * 1000000) AS HUGEINT)) AS rating_s,
           COUNT(product_rating) AS rating_n,
           MAX(product_available_quantity) AS product_available_quantity,
           MAX(product_reviews) AS product_reviews,
           MAX(product_expiry_date) AS product_expiry_date,
           MIN(product_release_date) AS product_release_date,
           arg_min(pet_category, source_row_id) FILTER (WHERE pet_category IS NOT NULL) AS pet_category,
           arg_min(product_color, source_row_id) FILTER (WHERE product_color IS NOT NULL) AS product_color,
           arg_min(product_size, source_row_id) FILTER (WHERE product_size IS NOT NULL) AS product_size,
           arg_min(product_material, source_row_id) FILTER (WHERE product_material IS NOT NULL) AS product_material,
           arg_min(product_description, source_row_id)
               FILTER (WHERE product_description IS NOT NULL) AS product_description
    FROM keyed
    GROUP BY product_nk
),
dim_products AS (
    SELECT CAST(ROW_NUMBER() OVER (ORDER BY product_nk) AS INTEGER) AS product_key,
           product_nk, product_name, product_category,
           CASE WHEN price_n > 0 THEN CAST(sign(price_s) * ((2 * abs(price_s) + price_n * 10000)
                // (2 * price_n * 10000)) AS DOUBLE) / 100 END AS product_price,
           product_available_quantity, pet_category,
           CASE WHEN weight_n > 0 THEN CAST(sign(weight_s) * ((2 * abs(weight_s) + weight_n * 10000)
                // (2 * weight_n * 10000)) AS DOUBLE) / 100 END AS product_weight,
           product_color, product_size, product_brand, product_material, product_description,
           CASE WHEN rating_n > 0 THEN CAST(sign(rating_s) * ((2 * abs(rating_s) + rating_n * 10000)
                // (2 * rating_n * 10000)) AS DOUBLE) / 100 END AS product_rating,
           product_reviews, product_release_date, product_expiry_date
    FROM product_members
)
