WITH open_days AS (
    SELECT *, sls_order_dt + unnest(range(sls_ship_dt - sls_order_dt))::INTEGER AS backlog_date FROM silver_sales
)
SELECT backlog_date, count(*) AS open_lines, coalesce(sum(sls_sales), 0)::BIGINT AS open_amount,
    min(sls_order_dt) AS oldest_order_date
FROM open_days GROUP BY ALL
