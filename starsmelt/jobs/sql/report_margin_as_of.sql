WITH costed AS (
    SELECT *, (
        SELECT prd_cost FROM silver_products WHERE prd_key = sls_prd_key AND prd_start_dt <= sls_order_dt
        ORDER BY prd_start_dt DESC, prd_id DESC NULLS LAST, prd_cost DESC LIMIT 1
    )::BIGINT * sls_quantity AS cost
    FROM silver_sales
    WHERE sls_prd_key IS NOT NULL AND sls_order_dt IS NOT NULL AND sls_sales IS NOT NULL AND sls_quantity IS NOT NULL
)
SELECT sls_prd_key AS product_number, year(sls_order_dt)::INTEGER AS order_year, count(*) AS line_count,
    sum(sls_sales)::BIGINT AS total_sales, count(*) - count(cost) AS uncosted_lines,
    coalesce(sum(cost), 0)::BIGINT AS total_cost, coalesce(sum(sls_sales - cost), 0)::BIGINT AS margin
FROM costed GROUP BY ALL
