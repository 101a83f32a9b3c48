SELECT * REPLACE (
    trim(regexp_replace(cst_firstname, '[\r\n]', '', 'g'), ' ') AS cst_firstname,
    trim(regexp_replace(cst_lastname, '[\r\n]', '', 'g'), ' ') AS cst_lastname
), raw.cst_firstname AS raw_cst_firstname, raw.cst_lastname AS raw_cst_lastname
FROM crm_cust_info AS raw
