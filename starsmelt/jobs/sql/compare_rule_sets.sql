-- Each cleaned row is written as one text, so that all six tables fit in one list.
WITH standard(table_name, line) AS (
    SELECT 'crm_cust_info', row(UNPACK(COLUMNS('^cst_')))::VARCHAR FROM silver_customers
    UNION ALL SELECT 'crm_prd_info', row(cat_id, UNPACK(COLUMNS('^prd_')))::VARCHAR FROM silver_products
    UNION ALL SELECT 'crm_sales_details', row(UNPACK(COLUMNS('^sls_')))::VARCHAR FROM silver_sales
    UNION ALL SELECT 'erp_cust_az12', (cid, bdate, gen)::VARCHAR FROM silver_demographics
    UNION ALL SELECT 'erp_loc_a101', (cid, cntry)::VARCHAR FROM silver_locations
    UNION ALL SELECT 'erp_px_cat_g1v2', (id, cat, subcat, maintenance)::VARCHAR FROM silver_categories
), alternative(rule_set, table_name, line) AS (
    SELECT 'trim-only', 'crm_cust_info', row(UNPACK(COLUMNS('^cst_')))::VARCHAR FROM trimmed_customers
    UNION ALL SELECT 'trim-only', 'crm_prd_info', row(cat_id, UNPACK(COLUMNS('^prd_')))::VARCHAR
    FROM unscrubbed_products
    UNION ALL SELECT 'trim-only', 'crm_sales_details', row(UNPACK(COLUMNS('^sls_')))::VARCHAR FROM unscrubbed_sales
    UNION ALL SELECT 'trim-only', 'erp_cust_az12', (cid, bdate, gen)::VARCHAR FROM trimmed_demographics
    UNION ALL SELECT 'trim-only', 'erp_loc_a101', (cid, cntry)::VARCHAR FROM trimmed_locations
    UNION ALL SELECT 'trim-only', 'erp_px_cat_g1v2', (id, cat, subcat, maintenance)::VARCHAR FROM erp_px_cat_g1v2
    UNION ALL SELECT 'keep-all', 'crm_cust_info', row(UNPACK(COLUMNS('^cst_')))::VARCHAR FROM silver_customers_all_rows
    UNION ALL SELECT 'keep-all', 'erp_cust_az12', (cid, bdate, gen)::VARCHAR FROM demographics_with_any_birthdate
    UNION ALL SELECT 'keep-all', * FROM standard WHERE table_name NOT IN ('crm_cust_info', 'erp_cust_az12')
), present AS (
    SELECT unnest(['trim-only', 'keep-all']) AS rule_set, * FROM standard
), fates AS (
    SELECT *, 'kept' AS fate FROM (FROM present INTERSECT ALL FROM alternative)
    UNION ALL SELECT *, 'removed' FROM (FROM present EXCEPT ALL FROM alternative)
    UNION ALL SELECT *, 'added' FROM (FROM alternative EXCEPT ALL FROM present)
)
SELECT table_name, rule_set, count(*) FILTER (fate = 'kept') AS rows_kept,
    count(*) FILTER (fate = 'removed') AS rows_removed, count(*) FILTER (fate = 'added') AS rows_added
FROM (SELECT table_name, unnest(['trim-only', 'keep-all']) AS rule_set FROM table_row_counts)
LEFT JOIN fates USING (table_name, rule_set)
GROUP BY ALL
