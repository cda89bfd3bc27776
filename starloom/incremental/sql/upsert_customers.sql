-- uses: customer_records
SELECT DISTINCT ON (cst_id) * EXCLUDE (tie_rank)
FROM customer_records
ORDER BY cst_id, cst_create_date DESC NULLS LAST, batch_no DESC NULLS LAST, tie_rank
