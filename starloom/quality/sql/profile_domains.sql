-- uses: silver_customers, silver_products, silver_demographics, silver_locations
WITH cells(column_name, spelling) AS (
    SELECT 'cst_marital_status', cst_marital_status FROM silver_customers
    UNION ALL SELECT 'prd_line', prd_line FROM silver_products
    UNION ALL SELECT 'gen', gen FROM silver_demographics
    UNION ALL SELECT 'cntry', cntry FROM silver_locations
    UNION ALL SELECT 'maintenance', maintenance FROM erp_px_cat_g1v2
)
SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY compared NULLS FIRST) AS sort_position,
       min(spelling) AS domain_value, count(*) AS row_count
FROM (SELECT *, upper(rtrim(spelling, ' ')) AS compared FROM cells)
GROUP BY column_name, compared
