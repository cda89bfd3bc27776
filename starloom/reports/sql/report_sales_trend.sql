-- uses: fact_sales
SELECT *, (sum(revenue) OVER timeline)::BIGINT AS running_revenue,
       revenue - lag(revenue) OVER timeline AS revenue_change
FROM (
    SELECT date_trunc('month', order_date)::DATE AS order_month, coalesce(sum(sales_amount), 0)::BIGINT AS revenue
    FROM fact_sales WHERE order_date IS NOT NULL GROUP BY ALL
)
WINDOW timeline AS (ORDER BY order_month)
