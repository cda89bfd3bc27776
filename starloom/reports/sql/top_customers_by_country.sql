-- uses: silver_customers, silver_locations, snapshot_lines
WITH residents AS (
    SELECT DISTINCT cst_id AS customer_id, upper(cntry) AS country
    FROM silver_customers JOIN silver_locations ON upper(rtrim(cst_key, ' ')) = upper(rtrim(cid, ' '))
), spending AS (
    SELECT customer_id, sum(amount)::BIGINT AS revenue FROM snapshot_lines GROUP BY customer_id HAVING revenue > 0
)
SELECT country, (row_number() OVER (PARTITION BY country ORDER BY revenue DESC, customer_id))::INTEGER AS customer_rank,
       customer_id, revenue, revenue / sum(revenue) OVER (PARTITION BY country) AS revenue_share
FROM residents JOIN spending USING (customer_id)
QUALIFY customer_rank <= 10
