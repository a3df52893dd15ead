SELECT
    transaction_id, customer_id, product_id, txn_timestamp, txn_timestamp::DATE AS sales_date,
    quantity::BIGINT AS quantity, try_cast(price::VARCHAR AS DECIMAL(18, 2)) AS price,
    customer_location
FROM {{silver_build}}
