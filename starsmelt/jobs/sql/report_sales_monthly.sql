WITH lines AS (
    SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM fact_sales WHERE order_date IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH))::DATE AS order_month FROM lines
), months AS (
    SELECT order_month, count(order_date) AS line_count,
        count(DISTINCT order_number) AS order_count, count(DISTINCT customer_key) AS customer_count,
        coalesce(sum(sales_amount), 0)::BIGINT AS total_sales, coalesce(sum(quantity), 0)::BIGINT AS total_quantity
    FROM calendar LEFT JOIN lines USING (order_month) GROUP BY ALL
)
SELECT m.*, (sum(m.total_sales) OVER (PARTITION BY year(m.order_month) ORDER BY m.order_month))::BIGINT AS ytd_sales,
    m.total_sales / nullif(earlier.total_sales, 0) AS yoy_ratio
FROM months AS m LEFT JOIN months AS earlier ON earlier.order_month = m.order_month - INTERVAL 1 YEAR
