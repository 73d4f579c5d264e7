-- One row per supplier natural key, attributes taken together from the
-- member row with the smallest row id.
, supplier_members AS (
    SELECT supplier_nk,
           arg_min({'name': supplier_name, 'contact': supplier_contact, 'email': supplier_email,
                    'phone': supplier_phone, 'address': supplier_address, 'city': supplier_city,
                    'country': supplier_country}, source_row_id) AS m
    FROM keyed
    GROUP BY supplier_nk
),
dim_suppliers AS (
    SELECT CAST(ROW_NUMBER() OVER (ORDER BY supplier_nk) AS INTEGER) AS supplier_key,
           supplier_nk, m.name AS supplier_name, m.contact AS supplier_contact,
           m.email AS supplier_email, m.phone AS supplier_phone, m.address AS supplier_address,
           m.city AS supplier_city, m.country AS supplier_country
    FROM supplier_members
)
