-- uses: profile_domains
SELECT sort_position, domain_value AS cntry, row_count FROM profile_domains WHERE column_name = 'cntry'
