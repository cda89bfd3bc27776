-- uses: delivered_lines
WITH batches AS (
    SELECT batch_no, count(*) AS lines,
           count(*) FILTER (length(sls_order_dt::VARCHAR) = 8 AND order_date IS NULL
                            OR length(sls_ship_dt::VARCHAR) = 8 AND shipping_date IS NULL
                            OR length(sls_due_dt::VARCHAR) = 8 AND due_date IS NULL) AS bad_lines
    FROM delivered_lines WHERE batch_no IS NOT NULL GROUP BY batch_no
)
SELECT *, if(bad_lines = 0, 'ok', 'failed') AS status,
       coalesce(arg_max(lines, batch_no) FILTER (bad_lines = 0) OVER so_far, 0) AS rows_after,
       max(batch_no) FILTER (bad_lines = 0) OVER so_far AS serving_batch
FROM batches
WINDOW so_far AS (ORDER BY batch_no)
