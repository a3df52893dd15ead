SELECT
    date_trunc('hour', txn_timestamp) AS hour_start, present.customer_location,
    count(*) AS transactions, count(*) FILTER (price IS NULL) AS unpriced,
    sum(quantity)::BIGINT AS total_quantity, sum(quantity * price) AS priced_revenue
FROM {{stream_silver_clean}}
LEFT JOIN {{current_versions}} AS present USING (customer_id)
WHERE txn_timestamp IS NOT NULL
GROUP BY ALL
