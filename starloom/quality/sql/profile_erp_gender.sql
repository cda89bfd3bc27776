-- uses: profile_domains
SELECT domain_value AS gen, row_count FROM profile_domains WHERE column_name = 'gen'
