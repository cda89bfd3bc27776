-- uses: flat_facts
SELECT (grouping(category) + grouping(subcategory))::INTEGER AS rollup_level, category, subcategory,
       sum(quantity)::BIGINT AS units, sum(sales_amount)::BIGINT AS revenue,
       sum(quantity::BIGINT * cost)::BIGINT AS total_cost, revenue - total_cost AS margin,
       margin / nullif(revenue, 0) AS margin_rate
FROM (
    SELECT * REPLACE (upper(rtrim(category, ' ')) AS category, upper(rtrim(subcategory, ' ')) AS subcategory)
    FROM flat_facts WHERE product_key IS NOT NULL AND sales_amount IS NOT NULL AND quantity IS NOT NULL
)
GROUP BY ROLLUP (category, subcategory) HAVING count(*) > 0
