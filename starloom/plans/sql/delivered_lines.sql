-- Every order line of the snapshot (null batch_no) and of the batches, in raw and in cleansed form.
SELECT *,
       upper(rtrim(sls_ord_num, ' ')) AS order_number,
       upper(rtrim(sls_prd_key, ' ')) AS product_number,
       sls_cust_id AS customer_id,
       try_strptime(regexp_extract(sls_order_dt::VARCHAR, '^\d{8}$'), '%Y%m%d')::DATE AS order_date,
       try_strptime(regexp_extract(sls_ship_dt::VARCHAR, '^\d{8}$'), '%Y%m%d')::DATE AS shipping_date,
       try_strptime(regexp_extract(sls_due_dt::VARCHAR, '^\d{8}$'), '%Y%m%d')::DATE AS due_date,
       coalesce(abs(sls_price::BIGINT) * sls_quantity, if(sls_sales > 0, sls_sales, NULL)) AS amount,
       if(sls_price IS NOT NULL AND coalesce(sls_sales, 1) > 0,
          sls_price,
          sls_sales::BIGINT // if(sls_quantity <> 0, sls_quantity, NULL)) AS price
FROM (FROM crm_sales_details UNION ALL BY NAME FROM crm_sales_delta)
