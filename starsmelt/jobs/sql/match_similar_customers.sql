-- Names are compared as lists of code points, because the built-in edit distance counts bytes.
WITH people AS (
    SELECT customer_id, birthdate, regexp_extract_all(
        translate(first_name || ' ' || last_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '(?s).'
    ) AS name
    FROM dim_customers WHERE first_name <> '' AND last_name <> '' AND birthdate >= DATE '1924-01-01'
), pairs AS (
    SELECT a.customer_id AS id_a, b.customer_id AS id_b, a.name AS shorter, b.name AS longer,
        list_position([a.name[i] IS DISTINCT FROM b.name[i] FOR i IN generate_series(1, len(b.name))], true) AS fork
    FROM people AS a JOIN people AS b USING (birthdate)
    WHERE a.customer_id <> b.customer_id AND len(b.name) - len(a.name) IN (0, 1)
)
SELECT least(id_a, id_b) AS customer_id_a, greatest(id_a, id_b) AS customer_id_b,
    min((fork IS NOT NULL)::INTEGER) AS name_distance
FROM pairs WHERE fork IS NULL OR longer[fork + 1:] IN (shorter[fork:], shorter[fork + 1:])
GROUP BY ALL
