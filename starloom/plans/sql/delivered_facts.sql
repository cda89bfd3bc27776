-- uses: delivered_lines, dim_products, dim_customers
SELECT sls_ord_num AS order_number, product_key, customer_key, order_date, shipping_date, due_date,
       amount AS sales_amount, sls_quantity AS quantity, price, batch_no
FROM delivered_lines
LEFT JOIN dim_customers USING (customer_id)
LEFT JOIN dim_products ON delivered_lines.product_number = upper(rtrim(dim_products.product_number, ' '))
