-- uses: flat_facts
SELECT grouping(country, gender, age_band)::INTEGER AS rollup_level, country, gender, age_band,
       count(DISTINCT customer_id) AS buyers, count(DISTINCT upper(rtrim(order_number, ' '))) AS orders,
       coalesce(sum(sales_amount), 0)::BIGINT AS revenue
FROM (
    SELECT * REPLACE (upper(country) AS country),
           (year(age(DATE '2026-01-01', birthdate)) // 10 * 10)::INTEGER AS age_band
    FROM flat_facts WHERE customer_key IS NOT NULL
)
GROUP BY CUBE (country, gender, age_band) HAVING count(*) > 0
