-- uses: silver_customers, silver_products, silver_sales, silver_demographics, silver_locations
-- uses: silver_categories, dim_customers, dim_products, fact_sales
SELECT 'silver' AS layer, 'crm_cust_info' AS object_name, 1 AS attempt, count(*) AS row_count FROM silver_customers
UNION ALL SELECT 'silver', 'crm_prd_info', 1, count(*) FROM silver_products
UNION ALL SELECT 'silver', 'crm_sales_details', 1, count(*) FROM silver_sales
UNION ALL SELECT 'silver', 'erp_cust_az12', 2, count(*) FROM silver_demographics
UNION ALL SELECT 'silver', 'erp_loc_a101', 2, count(*) FROM silver_locations
UNION ALL SELECT 'silver', 'erp_px_cat_g1v2', 2, count(*) FROM silver_categories
UNION ALL SELECT 'gold', 'dim_customers', 2, count(*) FROM dim_customers
UNION ALL SELECT 'gold', 'dim_products', 2, count(*) FROM dim_products
UNION ALL SELECT 'gold', 'fact_sales', 2, count(*) FROM fact_sales
