-- uses: extract_verdicts
SELECT table_name, file_name, line_text, reason FROM extract_verdicts WHERE reason IS NOT NULL
