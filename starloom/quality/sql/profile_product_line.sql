-- uses: profile_domains
SELECT domain_value AS prd_line, row_count FROM profile_domains WHERE column_name = 'prd_line'
