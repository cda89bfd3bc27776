-- uses: delivered_facts
SELECT * EXCLUDE (batch_no) FROM delivered_facts WHERE batch_no IS NULL
