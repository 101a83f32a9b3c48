SELECT cst_gndr AS crm_gender, gen AS erp_gender, coalesce(nullif(cst_gndr, 'n/a'), gen, 'n/a') AS resolved_gender,
    count(DISTINCT cst_id) AS customers
FROM silver_customers LEFT JOIN silver_demographics ON cid = cst_key GROUP BY ALL
