SELECT * REPLACE (regexp_replace(cid, '^[Nn][Aa][Ss]', '') AS cid), raw.cid AS raw_cid FROM erp_cust_az12 AS raw
