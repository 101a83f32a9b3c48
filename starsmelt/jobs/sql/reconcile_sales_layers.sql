WITH before_gold AS (
    SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, count(*) AS n,
        coalesce(sum(raw_amount), 0)::DECIMAL(38, 2) AS bronze_amount,
        coalesce(sum(sls_sales), 0)::BIGINT AS silver_amount
    FROM judged_sales_lines GROUP BY ALL
), gold AS (
    SELECT date_trunc('month', order_date)::DATE AS gold_month, count(*) AS gold_rows,
        coalesce(sum(sales_amount), 0)::BIGINT AS gold_amount,
        coalesce(sum(sales_amount) FILTER (product_key IS NULL OR customer_key IS NULL), 0)::BIGINT AS unlinked_amount
    FROM fact_sales GROUP BY ALL
)
SELECT order_month, n AS bronze_rows, n AS silver_rows, gold_rows, bronze_amount, silver_amount, gold_amount,
    unlinked_amount
FROM before_gold JOIN gold ON order_month IS NOT DISTINCT FROM gold_month
