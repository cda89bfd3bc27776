-- uses: dim_products, snapshot_lines
SELECT product_key, dim_products.product_number, product_name, category, max(order_date) AS last_order_date,
       (DATE '2026-01-01' - max(order_date))::INTEGER AS idle_days
FROM dim_products
LEFT JOIN snapshot_lines
       ON snapshot_lines.product_number = upper(rtrim(dim_products.product_number, ' '))
      AND order_date <= DATE '2026-01-01'
GROUP BY ALL HAVING count(*) FILTER (order_date >= DATE '2025-01-01') = 0
