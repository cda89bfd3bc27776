-- uses: dated_purchases
WITH cohorts AS (
    SELECT customer_id, min(order_month) AS cohort_month, count(*) OVER (PARTITION BY min(order_month)) AS cohort_size
    FROM dated_purchases GROUP BY customer_id
)
SELECT cohort_month, date_diff('month', cohort_month, order_month)::INTEGER AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       count(DISTINCT customer_id) / cohort_size AS retention, coalesce(sum(amount), 0)::BIGINT AS revenue
FROM dated_purchases JOIN cohorts USING (customer_id)
GROUP BY cohort_month, months_since, cohort_size
