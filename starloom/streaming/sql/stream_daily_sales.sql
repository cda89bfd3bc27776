-- uses: snapshot_lines
SELECT order_date, count(*) AS lines, coalesce(sum(sls_quantity), 0)::BIGINT AS units,
       coalesce(sum(amount), 0)::BIGINT AS revenue
FROM (SELECT DISTINCT * FROM snapshot_lines) GROUP BY order_date
