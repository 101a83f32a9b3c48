SELECT order_number, order_date, customer_id, country, gender, product_number, category, product_line,
    sales_amount, quantity
FROM fact_sales LEFT JOIN dim_customers USING (customer_key) LEFT JOIN dim_products USING (product_key)
