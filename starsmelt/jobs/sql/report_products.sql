WITH totals AS (
    SELECT product_key, product_number, category,
        count(DISTINCT order_number) AS order_count, count(DISTINCT customer_key) AS customer_count,
        coalesce(sum(sales_amount), 0)::BIGINT AS total_sales, coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
        max(order_date) AS last_order_date
    FROM dim_products LEFT JOIN fact_sales USING (product_key) GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER best_first AS sales_rank, (sum(total_sales) OVER best_first)::BIGINT AS cumulative_sales
    FROM totals WINDOW best_first AS (ORDER BY total_sales DESC, product_key)
)
SELECT *, CASE
    WHEN total_sales <= 0 THEN 'C'
    WHEN (cumulative_sales - total_sales)::HUGEINT * 100 < 80 * sum(total_sales) OVER () THEN 'A'
    WHEN (cumulative_sales - total_sales)::HUGEINT * 100 < 95 * sum(total_sales) OVER () THEN 'B'
    ELSE 'C'
END AS abc_class
FROM ranked
