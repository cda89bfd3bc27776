WITH cells(table_name, content) AS (
    SELECT 'crm_cust_info', to_json(t) FROM crm_cust_info AS t
    UNION ALL SELECT 'crm_prd_info', to_json(t) FROM crm_prd_info AS t
    UNION ALL SELECT 'crm_sales_details', to_json(t) FROM crm_sales_details AS t
    UNION ALL SELECT 'erp_cust_az12', to_json(t) FROM erp_cust_az12 AS t
    UNION ALL SELECT 'erp_loc_a101', to_json(t) FROM erp_loc_a101 AS t
    UNION ALL SELECT 'erp_px_cat_g1v2', to_json(t) FROM erp_px_cat_g1v2 AS t
), typed AS (
    SELECT table_name, column_name, data_type = 'VARCHAR' AS is_text, data_type LIKE '%INT%' AS is_number,
           content, content ->> column_name AS cell
    FROM information_schema.columns LEFT JOIN cells USING (table_name)
    WHERE table_name IN ('crm_cust_info', 'crm_prd_info', 'crm_sales_details', 'erp_cust_az12', 'erp_loc_a101',
                         'erp_px_cat_g1v2')
)
SELECT table_name, column_name, count(content) AS row_count, count(content) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count,
       CASE WHEN is_text THEN count(*) FILTER (regexp_matches(cell, '^ | $')) END AS padded_count,
       CASE WHEN is_text THEN max(length(cell))::INTEGER END AS max_length,
       CASE WHEN is_number THEN min(TRY_CAST(cell AS BIGINT))::VARCHAR WHEN NOT is_text THEN min(cell[:10]) END
           AS min_value,
       CASE WHEN is_number THEN max(TRY_CAST(cell AS BIGINT))::VARCHAR WHEN NOT is_text THEN max(cell[:10]) END
           AS max_value
FROM typed
GROUP BY table_name, column_name, is_text, is_number
