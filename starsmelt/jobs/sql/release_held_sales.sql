WITH states AS (
    SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_sales,
        CASE
            WHEN sls_cust_id IN (SELECT cst_id FROM crm_cust_info) THEN 'known'
            WHEN sls_cust_id IN (SELECT cst_id FROM crm_cust_delta) THEN 'late'
            ELSE 'missing'
        END AS customer_state,
        CASE
            WHEN sls_prd_key IN (SELECT prd_key[7:] FROM crm_prd_info) THEN 'known'
            WHEN sls_prd_key IN (SELECT prd_key[7:] FROM crm_prd_delta) THEN 'late'
            ELSE 'missing'
        END AS product_state
    FROM silver_sales
)
SELECT *, customer_state <> 'missing' AND product_state <> 'missing' AS released
FROM states WHERE customer_state <> 'known' OR product_state <> 'known'
