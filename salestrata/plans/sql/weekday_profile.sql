SELECT
    day_of_week, day_name, is_weekend,
    count(*) AS calendar_days, count(*) FILTER (fact_rows > 0) AS selling_days,
    avg(quantity) AS mean_quantity, avg(revenue) AS mean_revenue, avg(customers) AS mean_customers
FROM (
    SELECT
        calendar_date, day_of_week, day_name, is_weekend, count(sales_date) AS fact_rows,
        coalesce(sum(total_quantity), 0) AS quantity, coalesce(sum(total_revenue), 0) AS revenue,
        count(DISTINCT customer_id) AS customers
    FROM {{dim_date_build}}
    LEFT JOIN {{fact_sales_build}} ON sales_date = calendar_date
    GROUP BY ALL
)
GROUP BY ALL
