-- uses: customer_demographics
SELECT cst_gndr AS crm_gender, gen AS erp_gender, count(*) AS pairs, count(DISTINCT cst_id) AS customers,
       CASE WHEN cst_gndr <> 'n/a' THEN 'crm' WHEN gen <> 'n/a' THEN 'erp' ELSE 'none' END AS decided_by,
       concat(cst_gndr, '/', gen) IN ('Female/Male', 'Male/Female') AS conflict
FROM customer_demographics
GROUP BY cst_gndr, gen
