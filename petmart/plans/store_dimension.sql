-- One row per store natural key; all attributes are key parts, taken from
-- the member row with the smallest row id.
, store_members AS (
    SELECT store_nk,
           arg_min({'name': store_name, 'location': store_location, 'city': store_city,
                    'state': store_state, 'country': store_country, 'phone': store_phone,
                    'email': store_email}, source_row_id) AS m
    FROM keyed
    GROUP BY store_nk
),
dim_stores AS (
    SELECT CAST(ROW_NUMBER() OVER (ORDER BY store_nk) AS INTEGER) AS store_key,
           store_nk, m.name AS store_name, m.location AS store_location, m.city AS store_city,
           m.state AS store_state, m.country AS store_country, m.phone AS store_phone,
           m.email AS store_email
    FROM store_members
)
