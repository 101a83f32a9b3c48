WITH customer_orders AS (
    SELECT sls_cust_id AS customer_id, sls_ord_num AS order_number, min(sls_order_dt) AS order_date,
        count(*) AS line_count, coalesce(sum(sls_sales), 0)::BIGINT AS order_value
    FROM silver_sales WHERE sls_cust_id IS NOT NULL AND sls_ord_num IS NOT NULL GROUP BY ALL
)
SELECT *, row_number() OVER in_time AS sequence_no,
    (order_date - lag(order_date) OVER in_time)::INTEGER AS days_since_previous,
    (sum(order_value) OVER in_time)::BIGINT AS running_spend
FROM customer_orders WHERE order_date IS NOT NULL
WINDOW in_time AS (PARTITION BY customer_id ORDER BY order_date, order_number)
