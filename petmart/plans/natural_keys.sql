-- on staged sales
SELECT source_row_id, customer_nk, seller_nk, supplier_nk, store_nk, product_nk, date_key
FROM keyed
