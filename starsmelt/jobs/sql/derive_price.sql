-- The quotient is rounded in whole cents, because dividing decimals would give a float.
WITH cents AS (SELECT *, (sls_sales * 100)::HUGEINT AS a, nullif(sls_quantity, 0)::HUGEINT AS q FROM crm_sales_details)
SELECT * EXCLUDE (a, q) REPLACE (
    CASE WHEN sls_price > 0 THEN sls_price ELSE sign(a * q) * ((2 * abs(a) + abs(q)) // (2 * abs(q))) * 0.01 END
    ::DECIMAL(10, 2) AS sls_price
), cents.sls_price AS raw_sls_price
FROM cents
