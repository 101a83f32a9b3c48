WITH checks(check_no, table_name, check_name, result_rows) AS (
    SELECT 1, 'dim_customers', 'customer_key is unique', count(*)
    FROM (SELECT customer_key FROM dim_customers GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 2, 'dim_products', 'product_key is unique', count(*)
    FROM (SELECT product_key FROM dim_products GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 3, 'fact_sales', 'every line finds both dimensions', count(*) FROM check_star_integrity
    UNION ALL SELECT 4, 'dim_customers', 'customer_id is present and unique', count(*)
    FROM (SELECT customer_id FROM dim_customers GROUP BY ALL HAVING count(customer_id) <> 1)
    UNION ALL SELECT 5, 'dim_products', 'product_number is present and unique', count(*)
    FROM (SELECT product_number FROM dim_products GROUP BY ALL HAVING count(product_number) <> 1)
    UNION ALL SELECT 6, 'fact_sales', 'no line is multiplied', count(*) - (SELECT count(*) FROM crm_sales_details)
    FROM fact_sales
)
SELECT check_no, table_name, check_name, 'assertion' AS kind, result_rows, result_rows = 0 AS passed FROM checks
