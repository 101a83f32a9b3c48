SELECT cntry FROM silver_locations GROUP BY ALL ORDER BY ALL
