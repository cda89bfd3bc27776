-- uses: snapshot_lines
SELECT sls_ord_num, sls_prd_key, sls_quantity, sls_price AS raw_price, amount AS sales_amount,
       price AS standard_price, if(sls_price > 0, sls_price, amount // nullif(sls_quantity, 0)) AS consistent_price
FROM snapshot_lines
WHERE standard_price IS DISTINCT FROM consistent_price
