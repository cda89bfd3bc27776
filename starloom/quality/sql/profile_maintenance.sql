-- uses: profile_domains
SELECT domain_value AS maintenance, row_count FROM profile_domains WHERE column_name = 'maintenance'
