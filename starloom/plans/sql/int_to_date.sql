-- uses: snapshot_lines
SELECT 'sls_order_dt' AS column_name, sls_order_dt AS raw_value, count(*) AS lines, order_date AS parsed_date
FROM snapshot_lines GROUP BY ALL
UNION ALL SELECT 'sls_ship_dt', sls_ship_dt, count(*), shipping_date FROM snapshot_lines GROUP BY ALL
UNION ALL SELECT 'sls_due_dt', sls_due_dt, count(*), due_date FROM snapshot_lines GROUP BY ALL
