SELECT
    calendar_date, revenue,
    sum(revenue) OVER (PARTITION BY year, month ORDER BY calendar_date) AS month_to_date,
    sum(revenue) OVER (PARTITION BY year, quarter ORDER BY calendar_date) AS quarter_to_date,
    sum(revenue) OVER (PARTITION BY year ORDER BY calendar_date) AS year_to_date,
    lag(revenue, 7) OVER (ORDER BY calendar_date) AS week_earlier
FROM (
    SELECT calendar_date, year, quarter, month, coalesce(sum(total_revenue), 0) AS revenue
    FROM {{dim_date_build}}
    LEFT JOIN {{fact_sales_build}} ON sales_date = calendar_date
    GROUP BY ALL
)
