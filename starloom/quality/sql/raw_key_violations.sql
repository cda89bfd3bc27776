WITH keyed(table_name, key_value, content) AS (
    SELECT 'crm_cust_info', cst_id::VARCHAR, to_json(t) FROM crm_cust_info AS t
    UNION ALL SELECT 'erp_cust_az12', regexp_replace(cid, '^NAS', '', 'i'), to_json(t) FROM erp_cust_az12 AS t
    UNION ALL SELECT 'erp_loc_a101', translate(cid, '-', ''), to_json(t) FROM erp_loc_a101 AS t
    UNION ALL SELECT 'erp_px_cat_g1v2', id, to_json(t) FROM erp_px_cat_g1v2 AS t
)
SELECT table_name, key_value, count(*) AS duplicate_count, count(DISTINCT content) AS distinct_rows
FROM (SELECT * REPLACE (upper(rtrim(key_value, ' ')) AS key_value) FROM keyed)
GROUP BY table_name, key_value
HAVING key_value IS NULL OR duplicate_count > 1
