SELECT * EXCLUDE (sls_sales, sls_quantity, sls_price),
    len([t FOR t IN [sls_order_dt, sls_ship_dt, sls_due_dt] IF t = '0000-00-00'])::INTEGER AS zero_dates
FROM crm_sales_delta WHERE '0000-00-00' IN (sls_order_dt, sls_ship_dt, sls_due_dt)
