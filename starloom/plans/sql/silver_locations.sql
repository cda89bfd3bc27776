-- uses: canonical_country
SELECT translate(cid, '-', '') AS cid, country AS cntry, TIMESTAMP '2026-01-01' AS dwh_create_date
FROM canonical_country
