WITH sales AS (SELECT * FROM {{sales_with_version}})
SELECT
    basis, date_trunc('month', txn_timestamp)::DATE AS month_start, customer_location,
    count(*) AS transactions, sum(quantity)::BIGINT AS total_quantity,
    sum(quantity * price) AS total_revenue
FROM (
    SELECT 'at_sale' AS basis, txn_timestamp, location_at_sale AS customer_location, quantity, price
    FROM sales
    UNION ALL
    SELECT 'current', txn_timestamp, present.customer_location, quantity, price
    FROM sales
    LEFT JOIN {{current_versions}} AS present USING (customer_id)
)
GROUP BY ALL
