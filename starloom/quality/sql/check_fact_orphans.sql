-- uses: fact_sales, dim_customers, dim_products
SELECT fact_sales.*,
       dim_customers.* RENAME (customer_key AS dim_customer_key),
       dim_products.* RENAME (product_key AS dim_product_key)
FROM fact_sales LEFT JOIN dim_customers USING (customer_key) LEFT JOIN dim_products USING (product_key)
WHERE dim_customers.customer_key IS NULL OR dim_products.product_key IS NULL
