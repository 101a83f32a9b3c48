-- The outer joins give an empty table one row of nulls, which still shows its columns.
WITH one AS (SELECT 1), all_facts AS (
    SELECT * FROM fact_sales UNION ALL SELECT * FROM stream_fact_sales
), records(layer, table_name, is_row, record) AS (
    SELECT 'bronze', 'crm_cust_info', is_row, to_json(t)
    FROM one LEFT JOIN (SELECT *, true AS is_row FROM crm_cust_info) t ON true
    UNION ALL SELECT 'bronze', 'crm_prd_info', is_row, to_json(t)
    FROM one LEFT JOIN (SELECT *, true AS is_row FROM crm_prd_info) t ON true
    UNION ALL SELECT 'bronze', 'crm_sales_details', is_row, to_json(t)
    FROM one LEFT JOIN (SELECT *, true AS is_row FROM crm_sales_details) t ON true
    UNION ALL SELECT 'bronze', 'erp_cust_az12', is_row, to_json(t)
    FROM one LEFT JOIN (SELECT *, true AS is_row FROM erp_cust_az12) t ON true
    UNION ALL SELECT 'bronze', 'erp_loc_a101', is_row, to_json(t)
    FROM one LEFT JOIN (SELECT *, true AS is_row FROM erp_loc_a101) t ON true
    UNION ALL SELECT 'bronze', 'erp_px_cat_g1v2', is_row, to_json(t)
    FROM one LEFT JOIN (SELECT *, true AS is_row FROM erp_px_cat_g1v2) t ON true
    UNION ALL SELECT 'silver', 'crm_cust_info', is_row, to_json(t)
    FROM one LEFT JOIN (SELECT *, true AS is_row FROM silver_customers) t ON true
    UNION ALL SELECT 'silver', 'crm_prd_info', is_row, to_json(t)
    FROM one LEFT JOIN (SELECT *, true AS is_row FROM silver_products) t ON true
    UNION ALL SELECT 'silver', 'crm_sales_details', is_row, to_json(t)
    FROM one LEFT JOIN (SELECT *, true AS is_row FROM append_sales_delta) t ON true
    UNION ALL SELECT 'silver', 'erp_cust_az12', is_row, to_json(t)
    FROM one LEFT JOIN (SELECT *, true AS is_row FROM silver_demographics) t ON true
    UNION ALL SELECT 'silver', 'erp_loc_a101', is_row, to_json(t)
    FROM one LEFT JOIN (SELECT *, true AS is_row FROM silver_locations) t ON true
    UNION ALL SELECT 'silver', 'erp_px_cat_g1v2', is_row, to_json(t)
    FROM one LEFT JOIN (SELECT *, true AS is_row FROM silver_categories) t ON true
    UNION ALL SELECT 'gold', 'dim_customers', is_row, to_json(t)
    FROM one LEFT JOIN (SELECT *, true AS is_row FROM dim_customers) t ON true
    UNION ALL SELECT 'gold', 'dim_products', is_row, to_json(t)
    FROM one LEFT JOIN (SELECT *, true AS is_row FROM dim_products) t ON true
    UNION ALL SELECT 'gold', 'fact_sales', is_row, to_json(t)
    FROM one LEFT JOIN (SELECT *, true AS is_row FROM all_facts) t ON true
)
SELECT layer, table_name, array_to_string(json_keys(record)[:-2], ',') AS column_names, count(is_row) AS row_count,
    coalesce(sum(len([kind FOR kind IN json_type(record, '$.*') IF kind = 'NULL'])) FILTER (is_row), 0)::BIGINT
        AS null_cells
FROM records GROUP BY ALL
