-- uses: profile_domains
SELECT domain_value AS cst_marital_status, row_count FROM profile_domains WHERE column_name = 'cst_marital_status'
