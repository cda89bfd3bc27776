-- uses: flat_facts
WITH daily AS (
    SELECT upper(rtrim(category, ' ')) AS category, order_date, coalesce(sum(sales_amount), 0)::BIGINT AS revenue
    FROM flat_facts WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT today.*,
       sum(past.revenue) FILTER (today.order_date - past.order_date < 7) / 7 AS average_7d,
       coalesce(sum(past.revenue) FILTER (today.order_date - past.order_date BETWEEN 1 AND 28), 0) / 28 AS baseline_28d,
       sum(past.revenue) FILTER (year(past.order_date) = year(today.order_date))::BIGINT AS year_to_date,
       baseline_28d > 0 AND today.revenue > 2 * baseline_28d AS spike
FROM daily AS today
JOIN daily AS past
  ON past.category IS NOT DISTINCT FROM today.category AND today.order_date - past.order_date BETWEEN 0 AND 366
GROUP BY today.category, today.order_date, today.revenue
