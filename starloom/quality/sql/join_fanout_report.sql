-- uses: dim_customers, dim_products, snapshot_lines
WITH repeated(dimension, business_key, dimension_rows) AS (
    SELECT 'customer', customer_id::VARCHAR, count(*) FROM dim_customers GROUP BY ALL
    UNION ALL SELECT 'product', upper(rtrim(product_number, ' ')), count(*) FROM dim_products GROUP BY ALL
), sold(dimension, business_key, amount) AS (
    SELECT 'customer', customer_id::VARCHAR, amount FROM snapshot_lines
    UNION ALL SELECT 'product', product_number, amount FROM snapshot_lines
)
SELECT repeated.*, count(sold.dimension) AS sales_lines,
       count(sold.dimension) * (dimension_rows - 1) AS excess_rows,
       (coalesce(sum(amount), 0) * (dimension_rows - 1))::BIGINT AS excess_amount
FROM repeated LEFT JOIN sold USING (dimension, business_key)
WHERE dimension_rows > 1 AND repeated.business_key IS NOT NULL
GROUP BY repeated.dimension, repeated.business_key, dimension_rows
