-- uses: snapshot_lines
WITH calendar AS (
    SELECT unnest(generate_series(DATE '2021-01-01', DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS calendar_date
)
SELECT calendar_date, count(order_date) AS open_lines, coalesce(sum(sls_quantity), 0)::BIGINT AS open_units,
       coalesce(sum(amount), 0)::BIGINT AS open_amount
FROM calendar
LEFT JOIN snapshot_lines ON order_date <= calendar_date AND calendar_date < coalesce(shipping_date, DATE '9999-12-31')
GROUP BY calendar_date
