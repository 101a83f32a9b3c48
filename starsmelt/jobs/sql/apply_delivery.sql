-- with merge_customer_delta as silver_customers
-- with merge_product_versions as silver_products
-- with merge_sales_delta as silver_sales
SELECT * FROM fact_sales
