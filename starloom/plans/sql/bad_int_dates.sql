SELECT if(sls_order_dt <> 0, sls_order_dt, NULL) AS sls_order_dt
FROM crm_sales_details WHERE crm_sales_details.sls_order_dt NOT BETWEEN 19000101 AND 20500101
