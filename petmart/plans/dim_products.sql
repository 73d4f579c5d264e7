-- on staged sales with product_dimension
SELECT * FROM dim_products
