SELECT * FROM crm_sales_details
WHERE (least(sls_quantity, sls_price) > 0 AND sls_price::BIGINT * sls_quantity = sls_sales) IS NOT TRUE
