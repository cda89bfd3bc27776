-- uses: snapshot_lines
SELECT sls_sales, sls_quantity, sls_price, price FROM snapshot_lines
