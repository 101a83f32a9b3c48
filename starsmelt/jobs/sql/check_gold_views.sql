-- with merge_customer_delta as silver_customers
SELECT order_number, order_date, sales_amount, customer_key, product_key, customer_id, product_number
FROM fact_sales LEFT JOIN dim_customers USING (customer_key) LEFT JOIN dim_products USING (product_key)
WHERE customer_key IS NULL OR product_key IS NULL
