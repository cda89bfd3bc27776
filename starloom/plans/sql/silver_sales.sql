-- uses: snapshot_lines
SELECT sls_ord_num, sls_prd_key, sls_cust_id, order_date AS sls_order_dt, shipping_date AS sls_ship_dt,
       due_date AS sls_due_dt, amount AS sls_sales, sls_quantity, price AS sls_price,
       TIMESTAMP '2026-01-01' AS dwh_create_date
FROM snapshot_lines
