-- uses: silver_sales
SELECT * FROM (
    SELECT * EXCLUDE (dwh_create_date), concat_ws(',',
        if(sls_order_dt IS NULL, 'no_order_date', NULL),
        if(sls_order_dt > least(sls_ship_dt, sls_due_dt), 'date_order', NULL),
        if(least(sls_quantity, sls_price) > 0 AND sls_price * sls_quantity = sls_sales, NULL, 'measures'),
        if(sls_cust_id IN (SELECT cst_id FROM crm_cust_info), NULL, 'unknown_customer'),
        if(upper(rtrim(sls_prd_key, ' ')) IN (SELECT upper(rtrim(prd_key[7:], ' ')) FROM crm_prd_info),
           NULL, 'unknown_product')) AS reasons
    FROM silver_sales
) WHERE reasons <> ''
