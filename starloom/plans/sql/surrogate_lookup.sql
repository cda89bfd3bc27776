-- uses: dim_customers
SELECT sls_ord_num, sls_cust_id, customer_key
FROM crm_sales_details LEFT JOIN dim_customers ON sls_cust_id = customer_id
