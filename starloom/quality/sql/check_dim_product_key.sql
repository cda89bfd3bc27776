-- uses: dim_products
SELECT * FROM (SELECT product_key, count(*) AS duplicate_count FROM dim_products GROUP BY ALL)
WHERE duplicate_count > 1
