-- uses: silver_quality_suite, gold_quality_suite
SELECT * FROM silver_quality_suite UNION ALL SELECT * EXCLUDE (rows_checked) FROM gold_quality_suite
