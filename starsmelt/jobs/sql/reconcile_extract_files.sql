WITH lines AS (
    SELECT extract_name, file_name, line_no > 1 AS is_later, regexp_replace(line_text, '\r$', '') AS line,
        max(CASE WHEN line_no = 1 THEN line ELSE '' END) OVER (PARTITION BY extract_name, file_name) AS header_line
    FROM csv_extract_lines SEMI JOIN extract_widths USING (extract_name)
), malformed AS (
    SELECT extract_name, file_name, count(*) AS bad FROM quarantine_bad_lines GROUP BY ALL
)
SELECT extract_name, file_name, header_line, 1 + count(*) FILTER (is_later) AS line_count,
    count(*) FILTER (is_later AND line = '') AS empty_lines,
    count(*) FILTER (is_later AND line <> '' AND line = header_line) AS repeated_headers,
    count(*) FILTER (is_later AND line <> '') AS rows_loaded, coalesce(max(bad), 0) AS bad_lines
FROM lines LEFT JOIN malformed USING (extract_name, file_name)
GROUP BY extract_name, file_name, header_line
