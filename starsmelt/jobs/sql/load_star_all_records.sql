-- with dated_customer_records as silver_customers
-- with demographics_with_any_birthdate as silver_demographics
-- with silver_sales_text_dates as silver_sales
SELECT order_number, product_key, customer_id, marital_status, birthdate, create_date, order_date, shipping_date,
    due_date, sales_amount, quantity, price
FROM fact_sales LEFT JOIN dim_customers USING (customer_key)
