-- One row per seller natural key, attributes taken together from the member
-- row with the smallest row id, plus the full name.
, seller_members AS (
    SELECT seller_nk,
           arg_min({'first': seller_first_name, 'last': seller_last_name, 'email': seller_email,
                    'country': seller_country, 'postal': seller_postal_code}, source_row_id) AS m
    FROM keyed
    GROUP BY seller_nk
),
dim_sellers AS (
    SELECT CAST(ROW_NUMBER() OVER (ORDER BY seller_nk) AS INTEGER) AS seller_key,
           seller_nk, m.first AS seller_first_name, m.last AS seller_last_name,
           concat_ws(' ', m.first, m.last) AS seller_full_name, m.email AS seller_email,
           m.country AS seller_country, m.postal AS seller_postal_code
    FROM seller_members
)
