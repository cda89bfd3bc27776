-- uses: code_labels
WITH surviving AS (
    FROM (FROM crm_prd_info UNION ALL BY NAME FROM crm_prd_delta)
    QUALIFY prd_id IS NULL OR batch_no IS NOT DISTINCT FROM max(batch_no) OVER (PARTITION BY prd_id)
)
SELECT prd_id,
       translate(surviving.prd_key[:5], '-', '_') AS cat_id,
       surviving.prd_key[7:] AS prd_key,
       prd_nm,
       coalesce(surviving.prd_cost, 0) AS prd_cost,
       coalesce(product_lines[upper(trim(surviving.prd_line, ' '))], 'n/a') AS prd_line,
       surviving.prd_start_dt::DATE AS prd_start_dt,
       lead(surviving.prd_start_dt::DATE) OVER history - 1 AS prd_end_dt,
       batch_no
FROM surviving, code_labels
WINDOW history AS (
    PARTITION BY upper(rtrim(surviving.prd_key, ' '))
    ORDER BY surviving.prd_start_dt NULLS FIRST, prd_id NULLS FIRST, surviving.prd_key NULLS FIRST,
             prd_nm NULLS FIRST, surviving.prd_cost NULLS FIRST, surviving.prd_line NULLS FIRST, batch_no NULLS FIRST)
