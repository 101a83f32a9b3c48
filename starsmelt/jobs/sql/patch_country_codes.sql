SELECT cid, coalesce(MAP {'DE': 'Germany', 'US': 'United States'}[cntry], cntry, 'N/A') AS cntry FROM erp_loc_a101
