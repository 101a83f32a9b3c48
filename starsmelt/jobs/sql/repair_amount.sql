WITH priced AS (SELECT *, sls_quantity * abs(sls_price)::DECIMAL(28, 2) AS expected FROM crm_sales_details)
SELECT * EXCLUDE (expected) REPLACE (
    CASE WHEN sls_sales > 0 AND (sls_sales = expected) IS NOT FALSE THEN sls_sales ELSE expected END::DECIMAL(21, 2)
    AS sls_sales
), priced.sls_sales AS raw_sls_sales
FROM priced
