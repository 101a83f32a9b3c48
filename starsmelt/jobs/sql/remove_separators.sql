SELECT * REPLACE (replace(cid, '-', '') AS cid), raw.cid AS raw_cid FROM erp_loc_a101 AS raw
