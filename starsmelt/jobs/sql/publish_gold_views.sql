WITH facts AS (
    SELECT unnest(['before', 'after']) AS stage, sales_amount FROM fact_sales
    UNION ALL SELECT 'after', sales_amount FROM stream_fact_sales
), stages(stage) AS (VALUES ('before'), ('after'))
SELECT stage, 'fact_sales' AS view_name, count(facts.stage) AS row_count,
    coalesce(sum(sales_amount), 0)::BIGINT AS sales_total
FROM stages LEFT JOIN facts USING (stage) GROUP BY ALL
UNION ALL SELECT stage, 'dim_customers', (SELECT count(*) FROM dim_customers), NULL FROM stages
UNION ALL SELECT stage, 'dim_products', (SELECT count(*) FROM dim_products), NULL FROM stages
