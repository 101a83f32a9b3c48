SELECT cid, coalesce(standard, trim(cntry, ' '), 'n/a') AS cntry, raw.cntry AS raw_cntry
FROM erp_loc_a101 AS raw LEFT JOIN country_aliases ON alias = upper(trim(cntry, ' '))
