WITH checks(check_no, table_name, check_name, kind, result_rows) AS (
    SELECT 1, 'crm_cust_info', 'cst_id is present and unique', 'assertion', count(*)
    FROM check_primary_keys WHERE table_name = 'crm_cust_info'
    UNION ALL SELECT 2, 'crm_cust_info', 'no outer spaces in cst_lastname', 'assertion', count(*)
    FROM check_whitespace WHERE column_name = 'cst_lastname'
    UNION ALL SELECT 3, 'crm_cust_info', 'no outer spaces in cst_key', 'assertion', count(*)
    FROM check_whitespace WHERE column_name = 'cst_key'
    UNION ALL SELECT 4, 'crm_cust_info', 'values of cst_marital_status', 'listing', count(*)
    FROM (SELECT DISTINCT cst_marital_status FROM crm_cust_info)
    UNION ALL SELECT 5, 'crm_cust_info', 'every record is dated', 'assertion', count(*)
    FROM crm_cust_info WHERE cst_create_date IS NULL
    UNION ALL SELECT 6, 'crm_prd_info', 'costs are positive', 'assertion', count(*)
    FROM crm_prd_info WHERE prd_cost <= 0
    UNION ALL SELECT 7, 'crm_prd_info', 'values of prd_line', 'listing', count(*)
    FROM (SELECT DISTINCT prd_line FROM crm_prd_info)
    UNION ALL SELECT 8, 'crm_prd_info', 'no version ends before it starts', 'assertion', count(*)
    FROM check_product_date_order WHERE layer = 'bronze'
    UNION ALL SELECT 9, 'erp_px_cat_g1v2', 'no outer spaces in cat, subcat, maintenance', 'assertion', count(*)
    FROM erp_px_cat_g1v2 WHERE ' ' IN (cat[1], cat[-1], subcat[1], subcat[-1], maintenance[1], maintenance[-1])
    UNION ALL SELECT 10, 'erp_px_cat_g1v2', 'values of maintenance', 'listing', count(*)
    FROM (SELECT DISTINCT maintenance FROM erp_px_cat_g1v2)
)
SELECT *, kind = 'listing' OR result_rows = 0 AS passed FROM checks
