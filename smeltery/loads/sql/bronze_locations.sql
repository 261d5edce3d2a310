SELECT f[1] AS cid, f[2] AS cntry FROM $accepted_lines WHERE table_name = 'erp_loc_a101'
