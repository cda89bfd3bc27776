-- uses: snapshot_lines
WITH monthly AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS lines,
           list_sort(list((shipping_date - order_date)::INTEGER)) AS waits,
           count(*) FILTER (shipping_date > due_date) AS shipped_after_due
    FROM snapshot_lines WHERE shipping_date >= order_date GROUP BY ALL
)
SELECT order_month, lines, list_avg(waits) AS mean_days, waits[(lines * 50 + 99) // 100] AS p50_days,
       waits[(lines * 90 + 99) // 100] AS p90_days, waits[(lines * 99 + 99) // 100] AS p99_days,
       waits[lines] AS max_days, shipped_after_due
FROM monthly
