SELECT * REPLACE (
    coalesce(MAP {'F': 'Female', 'FEMALE': 'Female', 'M': 'Male', 'MALE': 'Male'}[upper(trim(gen, ' '))], 'n/a') AS gen
), raw.gen AS raw_gen
FROM erp_cust_az12 AS raw
