-- uses: code_labels
SELECT prd_id,
       translate(delivered.prd_key[:5], '-', '_') AS cat_id,
       delivered.prd_key[7:] AS prd_key,
       prd_nm,
       coalesce(delivered.prd_cost, 0) AS prd_cost,
       coalesce(product_lines[upper(trim(delivered.prd_line, ' '))], 'n/a') AS prd_line,
       delivered.prd_start_dt::DATE AS prd_start_dt,
       lead(delivered.prd_start_dt::DATE) OVER history - 1 AS prd_end_dt,
       TIMESTAMP '2026-01-01' AS dwh_create_date
FROM crm_prd_info AS delivered, code_labels
WINDOW history AS (
    PARTITION BY upper(rtrim(delivered.prd_key, ' '))
    ORDER BY delivered.prd_start_dt NULLS FIRST, prd_id NULLS FIRST, delivered.prd_key NULLS FIRST,
             prd_nm NULLS FIRST, delivered.prd_cost NULLS FIRST, delivered.prd_line NULLS FIRST)
