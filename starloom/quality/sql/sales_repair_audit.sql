-- uses: snapshot_lines
WITH cells(column_name, delivered, cleansed) AS (
    SELECT unnest(['sls_order_dt', 'sls_ship_dt', 'sls_due_dt', 'sls_sales', 'sls_price']),
           unnest([sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_price]),
           unnest([strftime(order_date, '%Y%m%d')::BIGINT, strftime(shipping_date, '%Y%m%d')::BIGINT,
                   strftime(due_date, '%Y%m%d')::BIGINT, amount, price])
    FROM snapshot_lines
)
SELECT column_name,
       CASE WHEN delivered = cleansed THEN 'kept'
            WHEN delivered <> cleansed THEN 'changed'
            WHEN cleansed IS NOT NULL THEN 'filled'
            WHEN delivered IS NOT NULL THEN 'nulled'
            ELSE 'missing' END AS outcome,
       count(*) AS lines,
       sum(coalesce(cleansed, 0) - coalesce(delivered, 0)) FILTER (column_name NOT LIKE '%dt')::BIGINT AS net_change
FROM cells GROUP BY ALL
