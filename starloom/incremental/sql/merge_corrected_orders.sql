-- uses: delivered_lines
SELECT sls_ord_num, sls_prd_key, sls_cust_id, order_date AS sls_order_dt, shipping_date AS sls_ship_dt,
       due_date AS sls_due_dt, amount AS sls_sales, sls_quantity, price AS sls_price,
       date_trunc('month', order_date)::DATE AS order_month, batch_no
FROM delivered_lines
QUALIFY order_number IS NULL OR batch_no IS NOT DISTINCT FROM max(batch_no) OVER (PARTITION BY order_number)
