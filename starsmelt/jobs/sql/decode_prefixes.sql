SELECT * REPLACE (
    coalesce(MAP {'F': 'Female', 'M': 'Male'}[upper(trim(regexp_replace(gen, '[\r\n]', '', 'g'), ' ')[1])], 'n/a')
    AS gen
), raw.gen AS raw_gen
FROM erp_cust_az12 AS raw
