-- Both deliveries' lines, cleaned, beside some raw values. Money is worked out in whole cents.
WITH dated AS (
    SELECT false AS in_delta, * EXCLUDE (sls_order_dt, sls_ship_dt, sls_due_dt), sls_due_dt AS raw_due_date, [
        CASE WHEN n BETWEEN 10000000 AND 99999999 THEN try(make_date(n // 10000, n // 100 % 100, n % 100)) END
        FOR n IN [sls_order_dt, sls_ship_dt, sls_due_dt]
    ] AS days
    FROM crm_sales_details
    UNION ALL
    SELECT true, * EXCLUDE (sls_order_dt, sls_ship_dt, sls_due_dt), NULL, [
        CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d') AND t >= '0001' THEN try_cast(t AS DATE) END
        FOR t IN [sls_order_dt, sls_ship_dt, sls_due_dt]
    ]
    FROM crm_sales_delta
), cents AS (
    SELECT *, (sls_sales * 100)::HUGEINT AS a, sls_quantity::HUGEINT AS q, (sls_price * 100)::HUGEINT AS p FROM dated
), repaired AS (
    SELECT *,
        CASE WHEN a IS NULL OR a <= 0 OR a <> q * abs(p) THEN q * abs(p) ELSE a END AS amount,
        CASE WHEN p > 0 THEN p ELSE a * sign(q) END AS dividend,
        CASE WHEN p > 0 THEN 100 ELSE 100 * nullif(abs(q), 0) END AS divisor
    FROM cents
)
SELECT trim(regexp_replace(sls_ord_num, '[\r\n]', '', 'g'), ' ') AS sls_ord_num,
    trim(regexp_replace(sls_prd_key, '[\r\n]', '', 'g'), ' ') AS sls_prd_key,
    sls_cust_id, days[1] AS sls_order_dt, days[2] AS sls_ship_dt, days[3] AS sls_due_dt,
    (sign(amount) * ((abs(amount) + 50) // 100))::BIGINT AS sls_sales,
    sls_quantity,
    (sign(dividend) * ((2 * abs(dividend) + divisor) // (2 * divisor)))::BIGINT AS sls_price,
    in_delta, raw_due_date, repaired.sls_sales AS raw_amount, repaired.sls_price AS raw_price,
    repaired.sls_ord_num AS raw_order_number, repaired.sls_prd_key AS raw_product_number
FROM repaired
