-- on staged sales
-- Per entity attribute: keys whose rows hold two or more distinct non-NULL values.
SELECT 'customer' AS entity, 'customer_age' AS attribute, COUNT(*) AS keys_total,
       COUNT(*) FILTER (WHERE n >= 2) AS keys_with_conflict
FROM (SELECT customer_nk, COUNT(DISTINCT customer_age) AS n FROM keyed GROUP BY customer_nk) AS per_key
UNION ALL
SELECT 'customer' AS entity, 'customer_country' AS attribute, COUNT(*) AS keys_total,
       COUNT(*) FILTER (WHERE n >= 2) AS keys_with_conflict
FROM (SELECT customer_nk, COUNT(DISTINCT customer_country) AS n FROM keyed GROUP BY customer_nk) AS per_key
UNION ALL
SELECT 'customer' AS entity, 'customer_postal_code' AS attribute, COUNT(*) AS keys_total,
       COUNT(*) FILTER (WHERE n >= 2) AS keys_with_conflict
FROM (SELECT customer_nk, COUNT(DISTINCT customer_postal_code) AS n FROM keyed GROUP BY customer_nk) AS per_key
UNION ALL
SELECT 'customer' AS entity, 'customer_pet_type' AS attribute, COUNT(*) AS keys_total,
       COUNT(*) FILTER (WHERE n >= 2) AS keys_with_conflict
FROM (SELECT customer_nk, COUNT(DISTINCT customer_pet_type) AS n FROM keyed GROUP BY customer_nk) AS per_key
UNION ALL
SELECT 'customer' AS entity, 'customer_pet_name' AS attribute, COUNT(*) AS keys_total,
       COUNT(*) FILTER (WHERE n >= 2) AS keys_with_conflict
FROM (SELECT customer_nk, COUNT(DISTINCT customer_pet_name) AS n FROM keyed GROUP BY customer_nk) AS per_key
UNION ALL
SELECT 'customer' AS entity, 'customer_pet_breed' AS attribute, COUNT(*) AS keys_total,
       COUNT(*) FILTER (WHERE n >= 2) AS keys_with_conflict
FROM (SELECT customer_nk, COUNT(DISTINCT customer_pet_breed) AS n FROM keyed GROUP BY customer_nk) AS per_key
UNION ALL
SELECT 'seller' AS entity, 'seller_country' AS attribute, COUNT(*) AS keys_total,
       COUNT(*) FILTER (WHERE n >= 2) AS keys_with_conflict
FROM (SELECT seller_nk, COUNT(DISTINCT seller_country) AS n FROM keyed GROUP BY seller_nk) AS per_key
UNION ALL
SELECT 'seller' AS entity, 'seller_postal_code' AS attribute, COUNT(*) AS keys_total,
       COUNT(*) FILTER (WHERE n >= 2) AS keys_with_conflict
FROM (SELECT seller_nk, COUNT(DISTINCT seller_postal_code) AS n FROM keyed GROUP BY seller_nk) AS per_key
UNION ALL
SELECT 'supplier' AS entity, 'supplier_contact' AS attribute, COUNT(*) AS keys_total,
       COUNT(*) FILTER (WHERE n >= 2) AS keys_with_conflict
FROM (SELECT supplier_nk, COUNT(DISTINCT supplier_contact) AS n FROM keyed GROUP BY supplier_nk) AS per_key
UNION ALL
SELECT 'supplier' AS entity, 'supplier_address' AS attribute, COUNT(*) AS keys_total,
       COUNT(*) FILTER (WHERE n >= 2) AS keys_with_conflict
FROM (SELECT supplier_nk, COUNT(DISTINCT supplier_address) AS n FROM keyed GROUP BY supplier_nk) AS per_key
UNION ALL
SELECT 'supplier' AS entity, 'supplier_city' AS attribute, COUNT(*) AS keys_total,
       COUNT(*) FILTER (WHERE n >= 2) AS keys_with_conflict
FROM (SELECT supplier_nk, COUNT(DISTINCT supplier_city) AS n FROM keyed GROUP BY supplier_nk) AS per_key
UNION ALL
SELECT 'supplier' AS entity, 'supplier_country' AS attribute, COUNT(*) AS keys_total,
       COUNT(*) FILTER (WHERE n >= 2) AS keys_with_conflict
FROM (SELECT supplier_nk, COUNT(DISTINCT supplier_country) AS n FROM keyed GROUP BY supplier_nk) AS per_key
UNION ALL
SELECT 'product' AS entity, 'product_price' AS attribute, COUNT(*) AS keys_total,
       COUNT(*) FILTER (WHERE n >= 2) AS keys_with_conflict
FROM (SELECT product_nk, COUNT(DISTINCT product_price) AS n FROM keyed GROUP BY product_nk) AS per_key
UNION ALL
SELECT 'product' AS entity, 'product_weight' AS attribute, COUNT(*) AS keys_total,
       COUNT(*) FILTER (WHERE n >= 2) AS keys_with_conflict
FROM (SELECT product_nk, COUNT(DISTINCT product_weight) AS n FROM keyed GROUP BY product_nk) AS per_key
UNION ALL
SELECT 'product' AS entity, 'product_rating' AS attribute, COUNT(*) AS keys_total,
       COUNT(*) FILTER (WHERE n >= 2) AS keys_with_conflict
FROM (SELECT product_nk, COUNT(DISTINCT product_rating) AS n FROM keyed GROUP BY product_nk) AS per_key
UNION ALL
SELECT 'product' AS entity, 'product_available_quantity' AS attribute, COUNT(*) AS keys_total,
       COUNT(*) FILTER (WHERE n >= 2) AS keys_with_conflict
FROM (SELECT product_nk, COUNT(DISTINCT product_available_quantity) AS n FROM keyed GROUP BY product_nk) AS per_key
UNION ALL
SELECT 'product' AS entity, 'product_reviews' AS attribute, COUNT(*) AS keys_total,
       COUNT(*) FILTER (WHERE n >= 2) AS keys_with_conflict
FROM (SELECT product_nk, COUNT(DISTINCT product_reviews) AS n FROM keyed GROUP BY product_nk) AS per_key
UNION ALL
SELECT 'product' AS entity, 'product_release_date' AS attribute, COUNT(*) AS keys_total,
       COUNT(*) FILTER (WHERE n >= 2) AS keys_with_conflict
FROM (SELECT product_nk, COUNT(DISTINCT product_release_date) AS n FROM keyed GROUP BY product_nk) AS per_key
UNION ALL
SELECT 'product' AS entity, 'product_expiry_date' AS attribute, COUNT(*) AS keys_total,
       COUNT(*) FILTER (WHERE n >= 2) AS keys_with_conflict
FROM (SELECT product_nk, COUNT(DISTINCT product_expiry_date) AS n FROM keyed GROUP BY product_nk) AS per_key
UNION ALL
SELECT 'product' AS entity, 'product_color' AS attribute, COUNT(*) AS keys_total,
       COUNT(*) FILTER (WHERE n >= 2) AS keys_with_conflict
FROM (SELECT product_nk, COUNT(DISTINCT product_color) AS n FROM keyed GROUP BY product_nk) AS per_key
UNION ALL
SELECT 'product' AS entity, 'product_size' AS attribute, COUNT(*) AS keys_total,
       COUNT(*) FILTER (WHERE n >= 2) AS keys_with_conflict
FROM (SELECT product_nk, COUNT(DISTINCT product_size) AS n FROM keyed GROUP BY product_nk) AS per_key
UNION ALL
SELECT 'product' AS entity, 'product_material' AS attribute, COUNT(*) AS keys_total,
       COUNT(*) FILTER (WHERE n >= 2) AS keys_with_conflict
FROM (SELECT product_nk, COUNT(DISTINCT product_material) AS n FROM keyed GROUP BY product_nk) AS per_key
UNION ALL
SELECT 'product' AS entity, 'product_description' AS attribute, COUNT(*) AS keys_total,
       COUNT(*) FILTER (WHERE n >= 2) AS keys_with_conflict
FROM (SELECT product_nk, COUNT(DISTINCT product_description) AS n FROM keyed GROUP BY product_nk) AS per_key
UNION ALL
SELECT 'product' AS entity, 'pet_category' AS attribute, COUNT(*) AS keys_total,
       COUNT(*) FILTER (WHERE n >= 2) AS keys_with_conflict
FROM (SELECT product_nk, COUNT(DISTINCT pet_category) AS n FROM keyed GROUP BY product_nk) AS per_key
