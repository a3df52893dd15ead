SELECT
    fact.customer_id,
    CASE
        WHEN fact.customer_id IS NULL THEN 'null_customer'
        WHEN current_rows IS NULL THEN 'no_version'
        WHEN current_rows = 0 THEN 'no_current_version'
        ELSE 'several_current_versions'
    END AS problem,
    count(*) AS fact_rows, sum(total_revenue) AS total_revenue, min(sales_date) AS first_sale
FROM {{fact_sales_build}} AS fact
LEFT JOIN (
    SELECT customer_id, count(*) FILTER (is_current) AS current_rows
    FROM customer_versions
    GROUP BY customer_id
) AS known ON fact.customer_id = known.customer_id
WHERE current_rows IS DISTINCT FROM 1
GROUP BY ALL
