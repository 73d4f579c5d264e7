-- on staged sales with store_dimension
SELECT * FROM dim_stores
