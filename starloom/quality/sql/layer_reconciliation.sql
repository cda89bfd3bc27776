-- uses: snapshot_lines, fact_sales
WITH delivered AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS raw_lines,
           coalesce(sum(sls_sales), 0)::BIGINT AS raw_amount, coalesce(sum(amount), 0)::BIGINT AS silver_amount
    FROM snapshot_lines GROUP BY ALL
), published AS (
    SELECT date_trunc('month', order_date)::DATE AS fact_month, count(*) AS fact_rows,
           coalesce(sum(sales_amount), 0)::BIGINT AS fact_amount,
           coalesce(sum(sales_amount) FILTER (customer_key + product_key IS NULL), 0)::BIGINT AS orphan_amount
    FROM fact_sales GROUP BY ALL
)
SELECT * EXCLUDE (fact_month) FROM delivered JOIN published ON order_month IS NOT DISTINCT FROM fact_month
