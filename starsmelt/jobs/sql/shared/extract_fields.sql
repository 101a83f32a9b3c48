-- The data lines of both archives, each field read as every type that a column can have.
WITH archived AS (
    SELECT *, 'csv' AS layout, ',' AS sep, '\d{4}-\d\d-\d\d' AS date_shape
    FROM csv_extract_lines
    UNION ALL
    SELECT *, 'tsv', chr(9), '\d\d?/\d\d?/\d{4}' FROM tsv_extract_lines
), lines AS (
    SELECT * REPLACE (regexp_replace(line_text, '\r$', '') AS line_text) FROM archived WHERE line_no > 1
), cut AS (
    SELECT *, CASE layout
        WHEN 'csv' THEN regexp_extract_all(line_text || sep, '("(?:[^"]|"")*"|[^,]*),', 1)
        ELSE regexp_extract_all(line_text || sep, '("(?:[^"]|"")*"|[^\t]*)\t', 1)
    END AS raw_fields
    FROM lines WHERE line_text <> ''
), unquoted AS (
    SELECT *, [
        nullif(CASE WHEN regexp_full_match(x, '"([^"]|"")*"') THEN replace(x[2:-2], '""', '"') ELSE x END, '')
        FOR x IN raw_fields
    ] AS texts
    FROM cut
)
SELECT layout, file_name, line_no, extract_name, line_text, [{
    'as_text': x,
    'as_int': CASE WHEN regexp_full_match(x, '-?\d+') THEN try_cast(x AS INTEGER) END,
    'as_bigint': CASE WHEN regexp_full_match(x, '-?\d+') THEN try_cast(x AS BIGINT) END,
    'as_money': CASE WHEN regexp_full_match(x, '-?\d+(\.\d\d?)?') THEN try_cast(x AS DECIMAL(10, 2)) END,
    'as_date': CASE WHEN regexp_full_match(x, date_shape) AND NOT contains(x, '0000') THEN CASE layout
        WHEN 'csv' THEN try_strptime(x, '%Y-%m-%d') ELSE try_strptime(x, '%m/%d/%Y')
    END::DATE END
} FOR x IN texts] AS f
FROM unquoted
