SELECT cid, bdate, if(bdate <= DATE '2026-01-01', bdate, NULL) AS birthdate FROM erp_cust_az12
