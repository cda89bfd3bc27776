-- uses: snapshot_lines
WITH fits AS (
    SELECT product_number, count(*) AS lines, covar_pop(y, x) / nullif(var_pop(x), 0) AS slope,
           avg(y) - slope * avg(x) AS height, corr(y, x) ^ 2 AS explained
    FROM (SELECT *, ln(sls_quantity) AS y, ln(sls_price) AS x
          FROM snapshot_lines WHERE sls_quantity > 0 AND sls_price > 0)
    WHERE product_number IS NOT NULL
    GROUP BY product_number
    HAVING count(*) >= 30 AND count(DISTINCT sls_price) > 1 AND count(DISTINCT sls_quantity) > 1
)
SELECT product_number, lines, if(abs(slope) <= 1e-9, 0, slope) AS elasticity,
       if(abs(height) <= 1e-9, 0, height) AS intercept, if(explained <= 1e-9, 0, explained) AS r_squared
FROM fits
