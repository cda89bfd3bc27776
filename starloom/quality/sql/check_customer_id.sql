-- uses: silver_customers
SELECT * FROM (SELECT cst_id, count(*) AS duplicate_count FROM silver_customers GROUP BY ALL)
WHERE cst_id IS NULL OR duplicate_count > 1
