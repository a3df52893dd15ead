SELECT
    calendar_date,
    strftime(calendar_date, '%Y%m%d')::INTEGER AS date_key,
    year(calendar_date)::INTEGER AS year,
    month(calendar_date)::INTEGER AS month,
    monthname(calendar_date) AS month_name,
    quarter(calendar_date)::INTEGER AS quarter,
    day(calendar_date)::INTEGER AS day,
    (dayofweek(calendar_date) + 1)::INTEGER AS day_of_week,
    dayname(calendar_date) AS day_name,
    isodow(calendar_date) >= 6 AS is_weekend
FROM (
    SELECT unnest(generate_series(min(sales_date), max(sales_date), INTERVAL 1 DAY))::DATE
        AS calendar_date
    FROM {{fact_sales_build}}
)
