-- uses: dated_purchases
WITH gaps AS (
    SELECT customer_id, order_date,
           order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM dated_purchases GROUP BY customer_id, order_date
), spelled AS (
    SELECT *, count(*) FILTER (gap > 90) OVER (PARTITION BY customer_id ORDER BY order_date) AS spell FROM gaps
)
SELECT customer_id, count(*) AS purchase_days, avg(gap) AS mean_gap, median(gap) AS median_gap,
       max(gap)::INTEGER AS max_gap, count(DISTINCT spell) AS spells, max(spell_days) AS longest_spell
FROM (SELECT *, count(*) OVER (PARTITION BY customer_id, spell) AS spell_days FROM spelled)
GROUP BY customer_id HAVING count(*) > 1
