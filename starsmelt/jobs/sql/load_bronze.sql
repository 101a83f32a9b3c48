WITH loaded AS (
    SELECT extract_name, count(*) AS n,
        count(*) FILTER (extract_name = 'crm_cust_info' AND f[7].as_date IS NULL) AS purged
    FROM extract_fields WHERE layout = 'csv' GROUP BY ALL
), malformed AS (
    SELECT extract_name, count(*) AS bad FROM quarantine_bad_lines GROUP BY ALL
)
SELECT extract_name AS table_name, 'SUCCESS' AS status, coalesce(n, 0) AS rows_loaded, coalesce(bad, 0) AS bad_lines,
    coalesce(purged, 0) AS rows_purged, coalesce(n - purged, 0) AS rows_stored
FROM extract_widths LEFT JOIN loaded USING (extract_name) LEFT JOIN malformed USING (extract_name)
