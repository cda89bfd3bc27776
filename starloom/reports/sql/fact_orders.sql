-- uses: snapshot_lines
SELECT order_number, min(sls_cust_id) AS customer_id, min(snapshot_lines.order_date) AS order_date,
       if(bool_and(shipping_date IS NOT NULL), max(shipping_date), NULL) AS completed_date,
       count(*) AS lines, count(DISTINCT product_number) AS products,
       coalesce(sum(sls_quantity), 0)::BIGINT AS units, coalesce(sum(amount), 0)::BIGINT AS revenue,
       count(DISTINCT sls_cust_id) > 1 OR count(DISTINCT snapshot_lines.order_date) > 1 AS conflicting
FROM snapshot_lines WHERE order_number IS NOT NULL GROUP BY order_number
