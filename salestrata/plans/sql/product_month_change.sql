WITH monthly AS (
    SELECT
        product_id, date_trunc('month', sales_date)::DATE AS month_start,
        sum(total_quantity) AS quantity, sum(total_revenue) AS revenue
    FROM {{fact_sales_build}}
    WHERE sales_date IS NOT NULL
    GROUP BY ALL
),
months AS (
    SELECT
        product_id,
        unnest(generate_series(
            min(month_start), (SELECT max(month_start) FROM monthly), INTERVAL 1 MONTH
        ))::DATE AS month_start
    FROM monthly
    WHERE product_id IS NOT NULL
    GROUP BY product_id
)
SELECT
    *, CASE WHEN abs(previous_revenue) > 0.005 THEN total_revenue / previous_revenue END
        AS revenue_ratio
FROM (
    SELECT
        product_id, month_start,
        coalesce(quantity, 0)::BIGINT AS total_quantity, coalesce(revenue, 0) AS total_revenue,
        lag(coalesce(revenue, 0)) OVER (PARTITION BY product_id ORDER BY month_start)
            AS previous_revenue
    FROM months
    LEFT JOIN monthly USING (product_id, month_start)
)
