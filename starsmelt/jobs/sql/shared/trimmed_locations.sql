SELECT replace(cid, '-', '') AS cid, coalesce(standard, trim(cntry, ' '), 'n/a') AS cntry
FROM erp_loc_a101 LEFT JOIN country_aliases ON alias = upper(trim(cntry, ' '))
