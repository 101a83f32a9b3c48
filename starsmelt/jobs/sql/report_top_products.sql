WITH totals AS (
    SELECT country, year(order_date)::INTEGER AS order_year, product_number, sum(sales_amount)::BIGINT AS total_sales
    FROM fact_sales JOIN dim_customers USING (customer_key) JOIN dim_products USING (product_key)
    WHERE order_date IS NOT NULL AND sales_amount IS NOT NULL GROUP BY ALL
)
SELECT country, order_year,
    (row_number() OVER (PARTITION BY country, order_year ORDER BY total_sales DESC, product_number))::INTEGER
        AS sales_rank,
    product_number, total_sales
FROM totals QUALIFY sales_rank <= 10
