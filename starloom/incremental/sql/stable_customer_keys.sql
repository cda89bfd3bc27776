-- uses: customer_records
SELECT cst_id AS customer_id, row_number() OVER (ORDER BY batch_no NULLS FIRST, cst_id) AS customer_key,
       batch_no AS first_batch
FROM (SELECT DISTINCT ON (cst_id) * FROM customer_records ORDER BY cst_id, batch_no NULLS FIRST)
