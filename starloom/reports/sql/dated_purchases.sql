-- uses: snapshot_lines
SELECT *, date_trunc('month', order_date)::DATE AS order_month
FROM snapshot_lines WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
