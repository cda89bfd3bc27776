-- uses: silver_customers, silver_demographics
SELECT silver_customers.*, bdate, gen, coalesce(nullif(cst_gndr, 'n/a'), gen, 'n/a') AS gender
FROM silver_customers
LEFT JOIN silver_demographics ON upper(rtrim(cst_key, ' ')) = upper(rtrim(cid, ' '))
