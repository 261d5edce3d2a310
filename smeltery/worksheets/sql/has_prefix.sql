FROM erp_cust_az12 WHERE cid ILIKE 'NAS%'
