-- uses: code_labels
SELECT cst_id, cst_marital_status, coalesce(statuses[upper(trim(cst_marital_status, ' '))], 'n/a') AS marital_status,
       cst_gndr, coalesce(crm_genders[upper(trim(cst_gndr, ' '))], 'n/a') AS gender
FROM crm_cust_info, code_labels
