"""DuckDB SQL reference implementations of selected queries, written for clarity rather than scale."""

# Expected output of ``queries.substring_dedup``, assuming unique document ids.
SUBSTRING_DEDUP_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING
    ) AS passage
    FROM numbered
), judged AS (
    SELECT *, place + 19 <= n_words AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

# The columns of ``queries.quality_rules`` that don't depend on the threshold table.
QUALITY_COUNTS_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS place, doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), numbered AS (
    SELECT place, unnest(words) AS word, generate_subscripts(words, 1) AS start, len(words) AS n_words FROM texts
), windows AS (
    SELECT place, start,
           string_agg(word, ' ') OVER (
               PARTITION BY place ORDER BY start ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
           ) AS five
    FROM numbered QUALIFY start + 4 <= n_words
), repeated AS (
    SELECT place, start FROM windows QUALIFY count(*) OVER (PARTITION BY place, five) > 1
), covered AS (
    SELECT place, count(DISTINCT word) AS total
    FROM (SELECT place, unnest(range(start, start + 5)) AS word FROM repeated) GROUP BY place
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(total, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (place)
"""

# The host and path of each URL in ``queries.url_filter``, with the longest matching rule and its verdict.
URL_RULE_MATCHES_SQL = """
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
           ('org', '/fr/', 'allow')
), parts AS (
    SELECT row_number() OVER () AS place, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, verdict
FROM parts LEFT JOIN rules ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY place ORDER BY length(rule) DESC) = 1
"""
