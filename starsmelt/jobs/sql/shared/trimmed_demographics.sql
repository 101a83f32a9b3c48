SELECT regexp_replace(cid, '^[Nn][Aa][Ss]', '') AS cid,
    CASE WHEN bdate <= DATE '2025-01-01' THEN bdate END AS bdate,
    coalesce(MAP {'F': 'Female', 'FEMALE': 'Female', 'M': 'Male', 'MALE': 'Male'}[upper(trim(gen, ' '))], 'N/A') AS gen
FROM erp_cust_az12
