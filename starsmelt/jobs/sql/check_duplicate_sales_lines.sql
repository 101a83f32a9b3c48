SELECT trim(regexp_replace(sls_ord_num, '[\r\n]', '', 'g'), ' ') AS sls_ord_num,
    trim(regexp_replace(sls_prd_key, '[\r\n]', '', 'g'), ' ') AS sls_prd_key,
    count(*) AS duplicate_count,
    count(DISTINCT (sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price))
        AS distinct_versions
FROM crm_sales_details GROUP BY 1, 2 HAVING count(*) > 1
