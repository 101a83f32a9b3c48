SELECT 1 AS step_no, 'silver_customers' AS table_name, 1 AS finished_in_run, count(*) AS row_count,
    NULL::BIGINT AS sales_total
FROM silver_customers
UNION ALL SELECT 2, 'silver_products', 1, count(*), NULL FROM silver_products
UNION ALL SELECT 3, 'silver_sales', 2, count(*), coalesce(sum(sls_sales), 0)::BIGINT FROM silver_sales
UNION ALL SELECT 4, 'silver_demographics', 2, count(*), NULL FROM silver_demographics
UNION ALL SELECT 5, 'silver_locations', 2, count(*), NULL FROM silver_locations
UNION ALL SELECT 6, 'silver_categories', 2, count(*), NULL FROM silver_categories
UNION ALL SELECT 7, 'dim_customers', 2, count(*), NULL FROM dim_customers
UNION ALL SELECT 8, 'dim_products', 2, count(*), NULL FROM dim_products
UNION ALL SELECT 9, 'fact_sales', 2, count(*), coalesce(sum(sales_amount), 0)::BIGINT FROM fact_sales
