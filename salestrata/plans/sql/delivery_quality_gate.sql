WITH checked AS (
    SELECT
        delivered,
        list_filter([
            CASE WHEN txn_timestamp IS NULL THEN 'bad_times' END,
            CASE WHEN coalesce(quantity, 0) <= 0 THEN 'bad_quantities' END,
            CASE WHEN price IS NULL THEN 'missing_prices' END,
            CASE WHEN customer_id IS NULL THEN 'null_customers' END,
            CASE WHEN product_id IS NULL THEN 'null_products' END,
            CASE WHEN row_number() OVER sending > 1 THEN 'extra_copies' END
        ], lambda name: name IS NOT NULL) AS defects
    FROM {{typed_transactions}}
    WINDOW sending AS (PARTITION BY delivered, ingestion_timestamp, transaction_id)
)
SELECT *, delivery_count * history_rows <= 2 * history_count * delivery_rows AS passed
FROM (
    SELECT
        check_name,
        (SELECT count(*) FROM checked WHERE delivered AND check_name IN defects) AS delivery_count,
        (SELECT count(*) FROM incoming_transactions) AS delivery_rows,
        (SELECT count(*) FROM checked WHERE NOT delivered AND check_name IN defects) AS history_count,
        (SELECT count(*) FROM landed_transactions) AS history_rows
    FROM unnest([
        'bad_times', 'bad_quantities', 'missing_prices', 'null_customers', 'null_products',
        'extra_copies'
    ]) AS checks(check_name)
)
