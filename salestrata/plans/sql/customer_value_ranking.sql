SELECT
    customer_id, revenue, active_days,
    (max(last_date) OVER () - last_date)::INTEGER AS recency_days,
    row_number() OVER by_value AS revenue_rank,
    (10 * (revenue_rank - 1) // count(*) OVER () + 1)::INTEGER AS decile,
    (sum(revenue) OVER by_value)::DOUBLE / nullif(sum(revenue) OVER (), 0) AS cumulative_share
FROM (
    SELECT
        customer_id,
        coalesce(sum(quantity * try_cast(price::VARCHAR AS DECIMAL(18, 2))::DECIMAL(28, 2)), 0)
            ::DECIMAL(38, 2) AS revenue,
        count(DISTINCT txn_timestamp::DATE)::INTEGER AS active_days,
        max(txn_timestamp::DATE) AS last_date
    FROM {{silver_build}}
    WHERE customer_id IS NOT NULL AND txn_timestamp IS NOT NULL
    GROUP BY customer_id
)
WINDOW by_value AS (ORDER BY revenue DESC, customer_id)
