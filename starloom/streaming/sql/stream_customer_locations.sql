-- uses: silver_locations
SELECT cst_id, cst_key, cst_create_date, cntry AS country
FROM crm_cust_info JOIN silver_locations ON upper(rtrim(cst_key, ' ')) = upper(rtrim(cid, ' '))
WHERE cst_id IS NOT NULL
