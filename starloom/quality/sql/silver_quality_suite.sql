-- uses: check_customer_id, check_customer_key_padding, check_product_id, check_product_name_padding
-- uses: check_product_cost, check_product_interval, check_raw_due_date, check_sales_date_order
-- uses: check_sales_measures, check_birthdate, check_category_padding
WITH counts(check_name, violations) AS (
    SELECT 'customer_id', count(*) FROM check_customer_id
    UNION ALL SELECT 'customer_key_padding', count(*) FROM check_customer_key_padding
    UNION ALL SELECT 'product_id', count(*) FROM check_product_id
    UNION ALL SELECT 'product_name_padding', count(*) FROM check_product_name_padding
    UNION ALL SELECT 'product_cost', count(*) FROM check_product_cost
    UNION ALL SELECT 'product_interval', count(*) FROM check_product_interval
    UNION ALL SELECT 'raw_due_date', count(*) FROM check_raw_due_date
    UNION ALL SELECT 'sales_date_order', count(*) FROM check_sales_date_order
    UNION ALL SELECT 'sales_measures', count(*) FROM check_sales_measures
    UNION ALL SELECT 'birthdate', count(*) FROM check_birthdate
    UNION ALL SELECT 'category_padding', count(*) FROM check_category_padding
)
SELECT *, violations = 0 AS passed FROM counts
