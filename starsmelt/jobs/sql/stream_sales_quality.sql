SELECT date_trunc('month', sls_order_dt)::DATE AS order_month,
    CASE
        WHEN raw_due_date NOT BETWEEN 19000101 AND 20500101 THEN 'bad_due_date'
        WHEN sls_order_dt > least(sls_ship_dt, sls_due_dt) THEN 'date_order'
        WHEN inconsistent THEN 'bad_amount'
        ELSE 'ok'
    END AS verdict,
    count(*) AS line_count
FROM judged_sales_lines GROUP BY ALL
