-- with unscrubbed_sales as silver_sales
-- with dim_customers_trim_only as dim_customers
-- with dim_products_trim_only as dim_products
SELECT * FROM fact_sales
