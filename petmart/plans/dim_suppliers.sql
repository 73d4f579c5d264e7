-- on staged sales with supplier_dimension
SELECT * FROM dim_suppliers
