SELECT prd_id, prd_key, prd_start_dt, lead(prd_start_dt::DATE) OVER history - 1 AS prd_end_dt
FROM crm_prd_info
WINDOW history AS (
    PARTITION BY upper(rtrim(prd_key, ' '))
    ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, prd_key NULLS FIRST)
