-- uses: snapshot_lines, dim_customers, dim_products
WITH strict AS (
    SELECT count(*) AS bad_lines
    FROM snapshot_lines
    WHERE (len(sls_order_dt::VARCHAR) = 8 AND order_date IS NULL)
       OR (len(sls_ship_dt::VARCHAR) = 8 AND shipping_date IS NULL)
       OR (len(sls_due_dt::VARCHAR) = 8 AND due_date IS NULL)
), runs AS (
    SELECT run_no, if(run_no = 3, bad_lines, 0) AS bad_lines, if(run_no = 3 AND bad_lines > 0, 2, run_no) AS serving
    FROM (VALUES (1), (2), (3)) AS numbers(run_no), strict
), priced AS (
    SELECT run_no, customer_id, product_number, amount, sls_quantity AS quantity,
           if(serving = 2, if(sls_price > 0, sls_price, amount // nullif(sls_quantity, 0)), price) AS price
    FROM snapshot_lines, runs
), facts AS (
    SELECT run_no, count(*) AS fact_rows, sum(price) AS price_total
    FROM priced
    LEFT JOIN dim_customers USING (customer_id)
    LEFT JOIN dim_products ON priced.product_number = upper(rtrim(dim_products.product_number, ' '))
    GROUP BY run_no
), violations AS (
    SELECT run_no, count(DISTINCT (amount, quantity, price)) AS triples
    FROM priced
    WHERE (quantity > 0 AND price > 0 AND amount = quantity * price) IS NOT TRUE
    GROUP BY run_no
)
SELECT run_no, if(bad_lines > 0, 'failed', 'ok') AS status, bad_lines,
       if(EXISTS (FROM crm_sales_details) OR EXISTS (FROM dim_customers) OR EXISTS (FROM crm_prd_info)
              OR EXISTS (FROM erp_cust_az12) OR EXISTS (FROM erp_loc_a101) OR EXISTS (FROM erp_px_cat_g1v2),
          TIMESTAMP '2026-01-01' + to_hours(serving - 1), NULL) AS loaded_at,
       coalesce(fact_rows, 0) AS fact_rows, coalesce(price_total, 0)::BIGINT AS price_total,
       coalesce(triples, 0) AS measure_violations
FROM runs LEFT JOIN facts USING (run_no) LEFT JOIN violations USING (run_no)
