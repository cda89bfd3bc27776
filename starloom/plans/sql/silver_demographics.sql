-- uses: code_labels
SELECT regexp_replace(cid, '^NAS', '', 'i') AS cid,
       if(bdate <= DATE '2026-01-01', bdate, NULL) AS bdate,
       coalesce(erp_genders[upper(trim(gen, ' '))], 'n/a') AS gen,
       TIMESTAMP '2026-01-01' AS dwh_create_date
FROM erp_cust_az12, code_labels
