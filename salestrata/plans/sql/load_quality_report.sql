SELECT
    ingestion_timestamp,
    count(*) AS row_count,
    count(*) FILTER (txn_timestamp IS NULL) AS bad_times,
    count(*) FILTER (coalesce(quantity, 0) <= 0) AS bad_quantities,
    count(*) FILTER (price IS NULL) AS missing_prices,
    count(*) FILTER (customer_id IS NULL) AS null_customers,
    count(*) FILTER (product_id IS NULL) AS null_products,
    count(*) - count(DISTINCT transaction_id) AS extra_copies,
    count(DISTINCT transaction_id) FILTER (first_load < ingestion_timestamp) AS resent_ids
FROM (
    SELECT *, min(ingestion_timestamp) OVER (PARTITION BY transaction_id) AS first_load
    FROM {{typed_transactions}}
    WHERE NOT delivered
)
GROUP BY ingestion_timestamp
