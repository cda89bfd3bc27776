SELECT * FROM crm_cust_info
WHERE regexp_matches(cst_key, '^ | $') OR regexp_matches(cst_firstname, '^ | $')
   OR regexp_matches(cst_lastname, '^ | $')
