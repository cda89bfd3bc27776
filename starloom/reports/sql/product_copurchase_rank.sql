-- uses: order_products
WITH RECURSIVE links AS (
    SELECT a.product_number AS giver, b.product_number AS taker,
           count(*) / sum(count(*)) OVER (PARTITION BY a.product_number) AS portion,
           count(DISTINCT a.product_number) OVER () AS nodes
    FROM order_products AS a JOIN order_products AS b USING (order_number)
    WHERE a.product_number <> b.product_number
    GROUP BY a.product_number, b.product_number
), walk(iteration, product_number, neighbours, score) AS (
    SELECT 0, giver, count(*), 1 / nodes FROM links GROUP BY giver, nodes
    UNION ALL
    SELECT iteration + 1, taker, count(*), 0.15::DOUBLE / nodes + 0.85 * sum(score * portion)
    FROM walk JOIN links ON giver = product_number
    WHERE iteration < 20
    GROUP BY iteration, taker, nodes
)
SELECT product_number, neighbours, score FROM walk WHERE iteration = 20
