WITH parsed AS (
    SELECT *, [
        CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d') AND t >= '0001' THEN try_cast(t AS DATE) END
        FOR t IN [sls_order_dt, sls_ship_dt, sls_due_dt]
    ] AS days
    FROM crm_sales_delta
)
SELECT * EXCLUDE (days) REPLACE (days[1] AS sls_order_dt, days[2] AS sls_ship_dt, days[3] AS sls_due_dt),
    COLUMNS('.*_dt') AS "raw_\0"
FROM parsed
