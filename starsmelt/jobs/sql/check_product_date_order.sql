WITH versions AS (
    SELECT 'bronze' AS layer, * FROM crm_prd_info UNION ALL BY NAME SELECT 'silver' AS layer, * FROM silver_products
)
SELECT layer, prd_id, prd_key, prd_start_dt::DATE AS start_date, prd_end_dt::DATE AS end_date
FROM versions WHERE prd_end_dt < prd_start_dt
