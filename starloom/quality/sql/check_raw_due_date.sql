SELECT if(sls_due_dt <> 0, sls_due_dt, NULL) AS sls_due_dt
FROM crm_sales_details WHERE crm_sales_details.sls_due_dt NOT BETWEEN 19000101 AND 20500101
