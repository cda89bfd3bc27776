-- uses: current_versions
WITH members(product_id, product_number, product_name, category_id, category, subcategory, maintenance_required,
             cost, product_line, start_date) AS (
    SELECT prd_id, prd_key, prd_nm, cat_id, cat, subcat, maintenance, prd_cost, prd_line, prd_start_dt
    FROM current_versions
    LEFT JOIN erp_px_cat_g1v2 ON upper(rtrim(cat_id, ' ')) = upper(rtrim(id, ' '))
)
SELECT row_number() OVER (
           ORDER BY product_id NULLS FIRST, upper(rtrim(product_number, ' ')) NULLS FIRST, product_number,
                    product_name NULLS FIRST, category_id NULLS FIRST, category NULLS FIRST,
                    subcategory NULLS FIRST, maintenance_required NULLS FIRST, cost, product_line,
                    start_date NULLS FIRST) AS product_key,
       *
FROM members
