-- uses: snapshot_lines
SELECT DISTINCT order_number, product_number
FROM snapshot_lines WHERE order_number IS NOT NULL AND product_number IS NOT NULL
