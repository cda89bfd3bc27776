-- uses: customer_demographics
SELECT cst_id, cst_gndr, gen, gender FROM customer_demographics
