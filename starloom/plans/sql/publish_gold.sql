-- uses: flat_facts
SELECT order_number, order_date, customer_id, country, gender, product_number, category, subcategory,
       product_line, cost, sales_amount, quantity, price
FROM flat_facts
