SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
    decoded.cst_marital_status, decoded.cst_gndr, cst_create_date
FROM latest_per_key JOIN (SELECT cst_id, cst_marital_status, cst_gndr FROM silver_customers) AS decoded USING (cst_id)
