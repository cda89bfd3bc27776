-- uses: check_dim_customer_key, check_dim_product_key, check_fact_orphans
WITH counts(check_name, rows_checked, violations) AS (
    SELECT 'dim_customer_key', (SELECT count(*) FROM dim_customers), count(*) FROM check_dim_customer_key
    UNION ALL SELECT 'dim_product_key', (SELECT count(*) FROM dim_products), count(*) FROM check_dim_product_key
    UNION ALL SELECT 'fact_orphans', (SELECT count(*) FROM fact_sales), count(*) FROM check_fact_orphans
)
SELECT *, violations = 0 AS passed FROM counts
