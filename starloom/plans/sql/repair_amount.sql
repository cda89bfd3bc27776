-- uses: snapshot_lines
SELECT sls_sales, sls_quantity, sls_price, amount AS sales_amount FROM snapshot_lines
