-- uses: dim_products, merge_product_versions
WITH sides AS (
    SELECT * EXCLUDE (product_key), 'old' AS side FROM dim_products
    UNION ALL
    SELECT prd_id, prd_key, prd_nm, cat_id, cat, subcat, maintenance, prd_cost, prd_line, prd_start_dt, 'new'
    FROM merge_product_versions
    LEFT JOIN erp_px_cat_g1v2 ON upper(rtrim(cat_id, ' ')) = upper(rtrim(id, ' '))
    WHERE prd_end_dt IS NULL
), counts AS (
    SELECT * EXCLUDE (side), count(*) FILTER (side = 'old') AS old_rows, count(*) FILTER (side = 'new') AS new_rows
    FROM sides GROUP BY ALL
)
SELECT *, if(new_rows > old_rows, 'added', 'removed') AS change_type FROM counts WHERE old_rows <> new_rows
