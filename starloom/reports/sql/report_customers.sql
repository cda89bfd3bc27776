-- uses: flat_facts
SELECT customer_key, customer_id, first_name, last_name, country,
       count(DISTINCT upper(rtrim(order_number, ' '))) AS orders,
       coalesce(sum(sales_amount), 0)::BIGINT AS revenue, coalesce(sum(quantity), 0)::BIGINT AS units,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM flat_facts WHERE customer_key IS NOT NULL GROUP BY ALL
