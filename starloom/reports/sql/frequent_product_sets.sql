-- uses: order_products
WITH RECURSIVE subsets(order_number, products, set_size, greatest_product) AS (
    SELECT order_number, product_number, 1, product_number FROM order_products
    UNION ALL
    SELECT order_number, products || '|' || product_number, set_size + 1, product_number
    FROM subsets JOIN order_products USING (order_number)
    WHERE set_size < 4 AND product_number > greatest_product
)
SELECT products, set_size, count(*) AS orders FROM subsets WHERE set_size > 1 GROUP BY ALL HAVING count(*) >= 10
