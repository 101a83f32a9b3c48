WITH lines AS (
    SELECT sls_ord_num AS order_number, in_delta, sls_sales, row(UNPACK(COLUMNS('^sls_'))) AS line
    FROM repaired_sales_lines WHERE sls_ord_num <> ''
), sides AS (
    SELECT order_number, in_delta, count(*) AS n, sum(sls_sales)::BIGINT AS amount, list(line ORDER BY line) AS content
    FROM lines GROUP BY ALL
)
SELECT sent.order_number,
    CASE WHEN held.n IS NULL THEN 'new' WHEN held.content IS NOT DISTINCT FROM sent.content THEN 'unchanged'
        ELSE 'corrected' END AS outcome,
    coalesce(held.n, 0) AS lines_removed, sent.n AS lines_added,
    coalesce(held.amount, 0) AS amount_removed, coalesce(sent.amount, 0) AS amount_added
FROM sides AS sent LEFT JOIN sides AS held ON held.order_number = sent.order_number AND NOT held.in_delta
WHERE sent.in_delta
