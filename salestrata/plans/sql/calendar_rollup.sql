SELECT
    CASE grouping(year, quarter, month)
        WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'all'
    END AS period_level,
    year, quarter, month,
    sum(total_quantity)::BIGINT AS total_quantity, sum(total_revenue) AS total_revenue,
    count(DISTINCT customer_id) AS customers, count(DISTINCT product_id) AS products
FROM {{fact_sales_build}}
JOIN {{dim_date_build}} ON sales_date = calendar_date
GROUP BY ROLLUP (year, quarter, month)
HAVING count(*) > 0
