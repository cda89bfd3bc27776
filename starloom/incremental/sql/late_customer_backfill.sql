-- uses: snapshot_lines
WITH arrivals AS (
    SELECT DISTINCT ON (cst_id) cst_id AS customer_id, batch_no AS resolved_batch, cst_key AS customer_number
    FROM crm_cust_delta ORDER BY cst_id, batch_no, cst_create_date DESC NULLS LAST, cst_key NULLS FIRST
)
SELECT customer_id, count(*) AS sales_lines, coalesce(sum(amount), 0)::BIGINT AS sales_amount,
       if(resolved_batch IS NULL, 'placeholder', 'resolved') AS status, resolved_batch, customer_number
FROM snapshot_lines LEFT JOIN arrivals USING (customer_id)
WHERE customer_id IS NOT NULL AND NOT EXISTS (FROM crm_cust_info WHERE cst_id = sls_cust_id)
GROUP BY ALL
