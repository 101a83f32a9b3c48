SELECT * REPLACE (CASE WHEN bdate <= DATE '2025-01-01' THEN bdate END AS bdate), raw.bdate AS raw_bdate
FROM erp_cust_az12 AS raw
