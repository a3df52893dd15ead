SELECT
    *,
    sum(revenue) OVER recent AS revenue_30d,
    (count(*) OVER recent)::INTEGER AS active_days_30d,
    (sales_date - lag(sales_date) OVER (PARTITION BY customer_id ORDER BY sales_date))::INTEGER
        AS days_since_previous
FROM (
    SELECT customer_id, sales_date, coalesce(sum(total_revenue), 0) AS revenue
    FROM {{fact_sales_build}}
    WHERE sales_date IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY ALL
)
WINDOW recent AS (PARTITION BY customer_id ORDER BY sales_date RANGE INTERVAL 29 DAY PRECEDING)
