-- on staged sales with customer_dimension
SELECT * FROM dim_customers
