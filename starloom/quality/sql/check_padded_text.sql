-- uses: silver_customers
WITH texts(table_name, column_name, padded_value) AS (
    SELECT 'crm_cust_info', 'cst_key', cst_key FROM silver_customers
    UNION ALL SELECT 'crm_prd_info', 'prd_nm', prd_nm FROM crm_prd_info
    UNION ALL SELECT 'erp_px_cat_g1v2', unnest(['cat', 'subcat', 'maintenance']), unnest([cat, subcat, maintenance])
    FROM erp_px_cat_g1v2
)
SELECT * FROM texts WHERE regexp_matches(padded_value, '^ +[^ ]')
