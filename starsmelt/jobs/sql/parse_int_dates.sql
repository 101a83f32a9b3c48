WITH parsed AS (
    SELECT *, [
        CASE WHEN n BETWEEN 10000000 AND 99999999 THEN try(make_date(n // 10000, n // 100 % 100, n % 100)) END
        FOR n IN [sls_order_dt, sls_ship_dt, sls_due_dt]
    ] AS days
    FROM crm_sales_details
)
SELECT * EXCLUDE (days) REPLACE (days[1] AS sls_order_dt, days[2] AS sls_ship_dt, days[3] AS sls_due_dt),
    COLUMNS('.*_dt') AS "raw_\0"
FROM parsed
