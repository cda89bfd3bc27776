SELECT * FROM (
    SELECT min(cst_key) AS cst_key, count(*) AS duplicate_count
    FROM crm_cust_info GROUP BY upper(rtrim(crm_cust_info.cst_key, ' '))
) WHERE duplicate_count > 1 OR cst_key IS NULL
