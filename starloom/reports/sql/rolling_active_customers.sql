-- uses: dated_purchases
WITH visits AS (SELECT DISTINCT customer_id, order_date AS visited FROM dated_purchases)
SELECT order_date,
       count(DISTINCT customer_id) FILTER (visited = order_date) AS buyers_1d,
       count(DISTINCT customer_id) FILTER (visited > order_date - 7) AS buyers_7d,
       count(DISTINCT customer_id) FILTER (visited > order_date - 30) AS buyers_30d,
       count(DISTINCT customer_id) AS buyers_365d
FROM (SELECT DISTINCT order_date FROM dated_purchases) JOIN visits ON visited BETWEEN order_date - 364 AND order_date
GROUP BY order_date
