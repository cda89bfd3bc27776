-- uses: code_labels
SELECT cid, cntry, coalesce(countries[upper(trim(cntry, ' '))], nullif(trim(cntry, ' '), ''), 'n/a') AS country
FROM erp_loc_a101, code_labels
