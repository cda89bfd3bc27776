-- uses: snapshot_lines
SELECT sls_ord_num AS order_number, order_date, shipping_date, due_date, amount AS sales_amount,
       sls_quantity AS quantity, price
FROM snapshot_lines
