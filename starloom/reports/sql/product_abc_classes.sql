-- uses: snapshot_lines
WITH ranked AS (
    SELECT *, row_number() OVER best_first AS revenue_position, sum(revenue) OVER best_first AS so_far,
           sum(revenue) OVER () AS overall
    FROM (SELECT product_number, sum(amount)::BIGINT AS revenue FROM snapshot_lines GROUP BY product_number)
    WHERE product_number IS NOT NULL AND revenue > 0
    WINDOW best_first AS (ORDER BY revenue DESC, product_number)
)
SELECT product_number, revenue, revenue_position, so_far / overall AS cumulative_share,
       CASE WHEN (so_far - revenue) * 100 < overall * 80 THEN 'A'
            WHEN (so_far - revenue) * 100 < overall * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
