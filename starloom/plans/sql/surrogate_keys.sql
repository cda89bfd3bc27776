-- uses: snapshot_lines
SELECT row_number() OVER (ORDER BY order_number) AS order_key, order_number
FROM snapshot_lines WHERE order_number IS NOT NULL GROUP BY order_number
