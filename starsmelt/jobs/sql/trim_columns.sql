SELECT * REPLACE (trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname),
    raw.cst_firstname AS raw_cst_firstname, raw.cst_lastname AS raw_cst_lastname
FROM crm_cust_info AS raw
