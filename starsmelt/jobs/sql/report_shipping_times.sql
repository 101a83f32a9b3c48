WITH waits AS (
    SELECT country, date_trunc('month', order_date)::DATE AS order_month, count(*) AS n,
        list_sort(list((shipping_date - order_date)::INTEGER)) AS days,
        count(*) FILTER (shipping_date > due_date) AS shipped_after_due
    FROM fact_sales LEFT JOIN dim_customers USING (customer_key) WHERE shipping_date >= order_date GROUP BY ALL
)
SELECT country, order_month, n AS line_count, list_sum(days) / n AS avg_days,
    days[(n * 50 + 99) // 100] AS median_days, days[(n * 95 + 99) // 100] AS p95_days, shipped_after_due
FROM waits
