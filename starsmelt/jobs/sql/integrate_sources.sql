SELECT COLUMNS('^cst_'), bdate, gen, cntry
FROM silver_customers
LEFT JOIN silver_demographics AS person ON person.cid = cst_key
LEFT JOIN silver_locations AS place ON place.cid = cst_key
