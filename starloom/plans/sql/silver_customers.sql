-- uses: latest_per_key, code_labels
SELECT newest.* REPLACE (
           trim(cst_firstname, ' ') AS cst_firstname,
           trim(cst_lastname, ' ') AS cst_lastname,
           coalesce(statuses[upper(trim(cst_marital_status, ' '))], 'n/a') AS cst_marital_status,
           coalesce(crm_genders[upper(trim(cst_gndr, ' '))], 'n/a') AS cst_gndr),
       TIMESTAMP '2026-01-01' AS dwh_create_date
FROM latest_per_key AS newest, code_labels
