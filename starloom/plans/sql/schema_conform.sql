-- uses: extract_verdicts
SELECT table_name, file_name, reason, count(*) AS lines FROM extract_verdicts GROUP BY ALL
