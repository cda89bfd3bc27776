-- uses: delivered_lines
SELECT * FROM delivered_lines WHERE batch_no IS NULL
