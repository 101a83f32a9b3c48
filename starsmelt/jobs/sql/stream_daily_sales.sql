SELECT sls_order_dt AS order_date, sls_prd_key AS product_number, count(*) AS line_count,
    coalesce(sum(sls_sales), 0)::BIGINT AS total_sales, coalesce(sum(sls_quantity), 0)::BIGINT AS total_quantity
FROM silver_sales WHERE sls_order_dt IS NOT NULL GROUP BY ALL
