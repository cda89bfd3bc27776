-- uses: snapshot_lines
SELECT row_number() OVER (ORDER BY amount NULLS FIRST, sls_quantity NULLS FIRST, price NULLS FIRST) AS sort_position,
       amount AS sls_sales, sls_quantity, price AS sls_price
FROM snapshot_lines
WHERE (least(sls_quantity, price) > 0 AND price * sls_quantity = amount) IS NOT TRUE
GROUP BY amount, sls_quantity, price
