WITH sales AS (
    SELECT
        *, date_trunc('month', min(sales_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM {{fact_sales_build}}
    WHERE sales_date IS NOT NULL AND customer_id IS NOT NULL
),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM sales GROUP BY ALL)
SELECT
    cohort_month, date_diff('month', cohort_month, sales_date)::INTEGER AS months_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    count(DISTINCT customer_id) / cohort_size AS retention,
    sum(total_revenue) AS revenue
FROM sales
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
