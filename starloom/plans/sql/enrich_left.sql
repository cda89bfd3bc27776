-- uses: silver_locations
SELECT cst_id, cst_key, cntry
FROM crm_cust_info LEFT JOIN silver_locations ON upper(rtrim(cst_key, ' ')) = upper(rtrim(cid, ' '))
