-- uses: order_products
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY product_number) AS n FROM order_products)
SELECT a.product_number AS product_a, b.product_number AS product_b, count(*) AS pair_orders,
       a.n AS orders_a, b.n AS orders_b, count(*) / a.n AS confidence_a_b, count(*) / b.n AS confidence_b_a,
       count(*) * (SELECT count(DISTINCT order_number) FROM order_products) / (a.n * b.n) AS lift
FROM counted AS a JOIN counted AS b ON a.order_number = b.order_number AND a.product_number < b.product_number
GROUP BY a.product_number, b.product_number, a.n, b.n HAVING count(*) >= 3
