-- on staged sales with seller_dimension
SELECT * FROM dim_sellers
