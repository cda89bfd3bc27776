-- Every record with an id, of the snapshot (null batch_no) and the batches, cleansed and ranked for ties.
-- uses: code_labels
SELECT records.* REPLACE (
           trim(cst_firstname, ' ') AS cst_firstname,
           trim(cst_lastname, ' ') AS cst_lastname,
           coalesce(statuses[upper(trim(cst_marital_status, ' '))], 'n/a') AS cst_marital_status,
           coalesce(crm_genders[upper(trim(cst_gndr, ' '))], 'n/a') AS cst_gndr),
       rank() OVER (ORDER BY cst_key NULLS FIRST, records.cst_firstname NULLS FIRST,
                             records.cst_lastname NULLS FIRST, records.cst_marital_status NULLS FIRST,
                             records.cst_gndr NULLS FIRST) AS tie_rank
FROM (FROM crm_cust_info UNION ALL BY NAME FROM crm_cust_delta) AS records, code_labels
WHERE cst_id IS NOT NULL
