-- uses: snapshot_lines
SELECT DISTINCT ON (line) sls_ord_num, sls_prd_key, sls_quantity, order_date, prd_id,
       prd_start_dt::DATE AS version_start, unit_cost, amount AS sales_amount,
       amount - sls_quantity::BIGINT * unit_cost AS margin
FROM (SELECT *, row_number() OVER () AS line FROM snapshot_lines)
LEFT JOIN (SELECT *, coalesce(prd_cost, 0) AS unit_cost FROM crm_prd_info)
       ON upper(rtrim(prd_key[7:], ' ')) = product_number AND prd_start_dt::DATE <= order_date
ORDER BY line, prd_start_dt DESC, prd_id DESC NULLS LAST, prd_cost DESC NULLS LAST
