SELECT customer_key, customer_id, country,
    (2025 - year(birthdate) - (dayofyear(birthdate) > 1)::INTEGER)::INTEGER AS age,
    count(DISTINCT order_number) AS order_count, count(DISTINCT product_key) AS product_count,
    coalesce(sum(sales_amount), 0)::BIGINT AS total_sales, coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date,
    (DATE '2025-01-01' - last_order_date)::INTEGER AS recency_days,
    total_sales / nullif(order_count, 0) AS avg_order_value
FROM dim_customers LEFT JOIN fact_sales USING (customer_key)
GROUP BY customer_key, customer_id, country, birthdate
