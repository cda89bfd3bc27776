-- uses: delivered_lines
WITH verdicts(batch_no, check_name, broken) AS (
    SELECT batch_no, unnest(['due_date', 'date_order', 'measures']),
           unnest([sls_due_dt NOT BETWEEN 19000101 AND 20500101,
                   order_date > least(shipping_date, due_date),
                   (least(sls_quantity, sls_price) > 0 AND sls_price::BIGINT * sls_quantity = sls_sales) IS NOT TRUE])
    FROM delivered_lines WHERE batch_no IS NOT NULL
)
SELECT batch_no, check_name, count(*) AS lines, count(*) FILTER (broken) AS violations,
       violations * 100 > lines AS alert
FROM verdicts GROUP BY batch_no, check_name
