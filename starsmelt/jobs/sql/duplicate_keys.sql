SELECT cst_id, count(*) AS duplicate_count FROM integrate_sources GROUP BY ALL HAVING duplicate_count > 1
