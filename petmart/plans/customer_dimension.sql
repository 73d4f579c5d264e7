-- One row per customer natural key, its attributes taken together from the
-- member row with the smallest row id.
, customer_members AS (
    SELECT customer_nk,
           arg_min({'first': customer_first_name, 'last': customer_last_name, 'age': customer_age,
                    'email': customer_email, 'country': customer_country,
                    'postal': customer_postal_code, 'pet_type': customer_pet_type,
                    'pet_name': customer_pet_name, 'pet_breed': customer_pet_breed,
                    'pet_category': pet_category}, source_row_id) AS m
    FROM keyed
    GROUP BY customer_nk
),
dim_customers AS (
    SELECT CAST(ROW_NUMBER() OVER (ORDER BY customer_nk) AS INTEGER) AS customer_key,
           customer_nk,
           m.first AS customer_first_name,
           m.last AS customer_last_name,
           concat_ws(' ', m.first, m.last) AS customer_full_name,
           m.age AS customer_age,
           m.email AS customer_email,
           m.country AS customer_country,
           m.postal AS customer_postal_code,
           m.pet_type AS customer_pet_type,
           m.pet_name AS customer_pet_name,
           m.pet_breed AS customer_pet_breed,
           m.pet_category AS pet_category
    FROM customer_members
)
