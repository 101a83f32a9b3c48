SELECT * EXCLUDE (is_new), count(*) FILTER (NOT is_new) AS copies_before, count(*) FILTER (is_new) AS copies_after
FROM (SELECT *, false AS is_new FROM load_gold UNION ALL SELECT *, true FROM described_merged_sales)
GROUP BY ALL HAVING copies_before <> copies_after
