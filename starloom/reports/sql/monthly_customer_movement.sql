-- uses: dated_purchases
WITH active AS (SELECT DISTINCT customer_id, order_month FROM dated_purchases),
carried AS (SELECT customer_id, (order_month + INTERVAL 1 MONTH)::DATE AS order_month FROM active),
firsts AS (SELECT customer_id, min(order_month) AS first_month FROM active GROUP BY customer_id),
states AS (
    SELECT order_month,
           CASE WHEN active.customer_id IS NULL THEN 'lapsed'
                WHEN carried.customer_id IS NOT NULL THEN 'retained'
                WHEN order_month = first_month THEN 'new'
                ELSE 'returning' END AS state
    FROM active FULL JOIN carried USING (customer_id, order_month) JOIN firsts USING (customer_id)
)
SELECT order_month, count(*) FILTER (state <> 'lapsed') AS active_customers,
       count(*) FILTER (state = 'new') AS new_customers, count(*) FILTER (state = 'retained') AS retained_customers,
       count(*) FILTER (state = 'returning') AS returning_customers,
       count(*) FILTER (state = 'lapsed') AS lapsed_customers
FROM states GROUP BY order_month HAVING active_customers > 0
