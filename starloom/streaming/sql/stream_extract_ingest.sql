-- uses: extract_verdicts
WITH files AS (
    SELECT DISTINCT source_table AS table_name, file_name FROM extract_lines
    WHERE source_table IN ('crm_cust_info', 'crm_prd_info', 'crm_sales_details', 'erp_cust_az12', 'erp_loc_a101',
                           'erp_px_cat_g1v2')
)
SELECT table_name, file_name, count(line_text) - count(reason) AS rows_loaded, count(reason) AS rows_rejected
FROM files LEFT JOIN extract_verdicts USING (table_name, file_name)
GROUP BY ALL
