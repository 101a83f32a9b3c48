WITH cells AS (
    SELECT 'crm_cust_info' AS table_name, [UNPACK(COLUMNS(*)::VARCHAR)] AS texts FROM silver_customers
    UNION ALL SELECT 'crm_prd_info', [UNPACK(COLUMNS(*)::VARCHAR)] FROM silver_products
    UNION ALL SELECT 'crm_sales_details', [UNPACK(COLUMNS(*)::VARCHAR)] FROM silver_sales
    UNION ALL SELECT 'erp_cust_az12', [UNPACK(COLUMNS(*)::VARCHAR)] FROM silver_demographics
    UNION ALL SELECT 'erp_loc_a101', [UNPACK(COLUMNS(*)::VARCHAR)] FROM silver_locations
    UNION ALL SELECT 'erp_px_cat_g1v2', [UNPACK(COLUMNS(*)::VARCHAR)] FROM silver_categories
)
SELECT table_name, row_count AS rows_in, count(texts) AS rows_out,
    coalesce(sum(len([t FOR t IN texts IF t IS NULL])), 0)::BIGINT AS null_cells,
    coalesce(sum(len([t FOR t IN texts IF t = 'n/a'])), 0)::BIGINT AS na_cells
FROM table_row_counts LEFT JOIN cells USING (table_name)
GROUP BY ALL
