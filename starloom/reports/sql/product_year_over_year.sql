-- uses: snapshot_lines
WITH yearly AS (
    SELECT product_number, year(order_date)::INTEGER AS order_year, coalesce(sum(amount), 0)::BIGINT AS revenue,
           coalesce(sum(amount) FILTER (quarter(order_date) = 1), 0)::BIGINT AS q1,
           coalesce(sum(amount) FILTER (quarter(order_date) = 2), 0)::BIGINT AS q2,
           coalesce(sum(amount) FILTER (quarter(order_date) = 3), 0)::BIGINT AS q3,
           coalesce(sum(amount) FILTER (quarter(order_date) = 4), 0)::BIGINT AS q4
    FROM snapshot_lines WHERE product_number IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
)
SELECT this.*, earlier.revenue AS previous_revenue,
       CASE WHEN earlier.revenue > 0 THEN (this.revenue - earlier.revenue) / earlier.revenue END AS growth,
       CASE sign(this.revenue::HUGEINT * count(*) OVER product - sum(this.revenue) OVER product)
            WHEN 1 THEN 'above' WHEN -1 THEN 'below' ELSE 'equal' END AS versus_average
FROM yearly AS this
LEFT JOIN yearly AS earlier ON earlier.product_number = this.product_number AND earlier.order_year = this.order_year - 1
WINDOW product AS (PARTITION BY this.product_number)
