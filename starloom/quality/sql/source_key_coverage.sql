-- uses: silver_customers, silver_demographics, silver_locations
WITH crm AS (SELECT upper(rtrim(cst_key, ' ')) AS customer_number, count(*) AS n FROM silver_customers GROUP BY ALL),
born AS (SELECT upper(rtrim(cid, ' ')) AS customer_number, count(*) AS n FROM silver_demographics GROUP BY ALL),
placed AS (SELECT upper(rtrim(cid, ' ')) AS customer_number, count(*) AS n FROM silver_locations GROUP BY ALL)
SELECT customer_number, coalesce(crm.n, 0) AS crm_rows, coalesce(born.n, 0) AS demographic_rows,
       coalesce(placed.n, 0) AS location_rows
FROM crm FULL JOIN born USING (customer_number) FULL JOIN placed USING (customer_number)
WHERE customer_number IS NOT NULL AND crm.n + born.n + placed.n IS NULL
