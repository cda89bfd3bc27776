-- uses: delivered_facts
SELECT * FROM delivered_facts WHERE batch_no IS NOT NULL
