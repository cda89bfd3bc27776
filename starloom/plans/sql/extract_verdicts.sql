-- Every archived line after a header, with its fields and the reason why it cannot be loaded, if any.
WITH layouts(table_name, types) AS (
    VALUES ('crm_cust_info', ['bigint', 'text', 'text', 'text', 'text', 'text', 'date']),
           ('crm_prd_info', ['bigint', 'text', 'text', 'int', 'text', 'timestamp', 'timestamp']),
           ('crm_sales_details', ['text', 'text', 'bigint', 'int', 'int', 'int', 'int', 'int', 'int']),
           ('erp_cust_az12', ['text', 'date', 'text']),
           ('erp_loc_a101', ['text', 'text']),
           ('erp_px_cat_g1v2', ['text', 'text', 'text', 'text'])
), lines AS (
    SELECT line_id, table_name, file_name, types, regexp_replace(line_text, '\r$', '') AS body
    FROM extract_lines JOIN layouts ON source_table = table_name
    WHERE line_no <> 1
), cells AS (
    SELECT line_id, unnest(types) AS kind, unnest(string_split(body, ',')) AS cell FROM lines
), flaws AS (
    SELECT line_id,
           bool_or(kind = 'text' AND length(cell) > 50) AS too_wide,
           bool_or(cell <> '' AND NOT CASE kind
               WHEN 'int' THEN regexp_full_match(cell, ' *[+-]?[0-9]+ *') AND TRY_CAST(cell AS INTEGER) IS NOT NULL
               WHEN 'bigint' THEN regexp_full_match(cell, ' *[+-]?[0-9]+ *') AND TRY_CAST(cell AS BIGINT) IS NOT NULL
               WHEN 'date' THEN regexp_full_match(cell, ' *\d{4}-\d\d-\d\d *')
                   AND coalesce(year(TRY_CAST(trim(cell, ' ') AS DATE)) > 0, false)
               WHEN 'timestamp' THEN regexp_full_match(cell, ' *\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)? *')
                   AND coalesce(year(TRY_CAST(trim(cell, ' ') AS TIMESTAMP)) > 0, false)
               ELSE true END) AS mistyped
    FROM cells GROUP BY line_id
)
SELECT table_name, file_name, body AS line_text,
       [nullif(cell, '') FOR cell IN string_split(body, ',')] AS fields,
       CASE WHEN len(string_split(body, ',')) <> len(types) THEN 'field_count'
            WHEN mistyped THEN 'type'
            WHEN too_wide THEN 'width' END AS reason
FROM lines JOIN flaws USING (line_id)
