SELECT
    quarter_start, customer_location,
    (row_number() OVER (
        PARTITION BY quarter_start, customer_location ORDER BY total_quantity DESC, product_id
    ))::INTEGER AS product_rank,
    product_id, total_quantity, total_revenue
FROM (
    SELECT
        date_trunc('quarter', sales_date)::DATE AS quarter_start, customer_location, product_id,
        sum(total_quantity)::BIGINT AS total_quantity, sum(total_revenue) AS total_revenue
    FROM {{fact_sales_build}}
    LEFT JOIN {{current_versions}} USING (customer_id)
    WHERE sales_date IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY product_rank <= 5
