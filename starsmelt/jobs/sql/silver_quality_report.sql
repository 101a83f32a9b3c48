WITH domains AS (
    SELECT column_name FROM code_value_domains WHERE layer = 'silver'
), checks(check_no, table_name, check_name, kind, result_rows) AS (
    SELECT 1, 'crm_cust_info', 'cst_id is present and unique', 'assertion', count(*)
    FROM (SELECT cst_id FROM silver_customers GROUP BY ALL HAVING count(cst_id) <> 1)
    UNION ALL SELECT 2, 'crm_cust_info', 'no outer spaces in cst_key', 'assertion', count(*)
    FROM silver_customers WHERE ' ' IN (cst_key[1], cst_key[-1])
    UNION ALL SELECT 3, 'crm_cust_info', 'values of cst_marital_status', 'listing', count(*)
    FROM domains WHERE column_name = 'cst_marital_status'
    UNION ALL SELECT 4, 'crm_prd_info', 'prd_id is present and unique', 'assertion', count(*)
    FROM (SELECT prd_id FROM silver_products GROUP BY ALL HAVING count(prd_id) <> 1)
    UNION ALL SELECT 5, 'crm_prd_info', 'no outer spaces in prd_nm', 'assertion', count(*)
    FROM silver_products WHERE ' ' IN (prd_nm[1], prd_nm[-1])
    UNION ALL SELECT 6, 'crm_prd_info', 'costs are present and not negative', 'assertion', count(*)
    FROM silver_products WHERE (prd_cost >= 0) IS NOT TRUE
    UNION ALL SELECT 7, 'crm_prd_info', 'values of prd_line', 'listing', count(*)
    FROM domains WHERE column_name = 'prd_line'
    UNION ALL SELECT 8, 'crm_prd_info', 'no version ends before it starts', 'assertion', count(*)
    FROM check_product_date_order WHERE layer = 'silver'
    UNION ALL SELECT 9, 'crm_sales_details', 'delivered due dates are in range', 'assertion', count(*)
    FROM check_integer_dates
    UNION ALL SELECT 10, 'crm_sales_details', 'orders precede shipping and payment', 'assertion', count(*)
    FROM check_sales_date_order
    UNION ALL SELECT 11, 'crm_sales_details', 'amount is quantity times price', 'assertion', count(*)
    FROM check_amount_identity
    UNION ALL SELECT 12, 'erp_cust_az12', 'birth dates are plausible', 'assertion', count(DISTINCT bdate)
    FROM silver_demographics WHERE bdate NOT BETWEEN DATE '1924-01-01' AND DATE '2025-01-01'
    UNION ALL SELECT 13, 'erp_cust_az12', 'values of gen', 'listing', count(*)
    FROM domains WHERE column_name = 'gen'
    UNION ALL SELECT 14, 'erp_loc_a101', 'values of cntry', 'listing', count(*)
    FROM domains WHERE column_name = 'cntry'
    UNION ALL SELECT 15, 'erp_px_cat_g1v2', 'no outer spaces in cat, subcat, maintenance', 'assertion', count(*)
    FROM silver_categories WHERE ' ' IN (cat[1], cat[-1], subcat[1], subcat[-1], maintenance[1], maintenance[-1])
    UNION ALL SELECT 16, 'erp_px_cat_g1v2', 'values of maintenance', 'listing', count(*)
    FROM domains WHERE column_name = 'maintenance'
)
SELECT *, kind = 'listing' OR result_rows = 0 AS passed FROM checks
