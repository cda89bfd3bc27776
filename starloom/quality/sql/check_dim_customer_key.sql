-- uses: dim_customers
SELECT * FROM (SELECT customer_key, count(*) AS duplicate_count FROM dim_customers GROUP BY ALL)
WHERE duplicate_count > 1
