-- uses: dated_purchases
SELECT customer_id, (DATE '2026-01-01' - max(order_date))::INTEGER AS recency_days,
       count(DISTINCT order_date) AS frequency, coalesce(sum(amount), 0)::BIGINT AS monetary
FROM dated_purchases WHERE order_date <= DATE '2026-01-01' GROUP BY customer_id
