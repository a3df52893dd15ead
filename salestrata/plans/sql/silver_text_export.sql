SELECT
    transaction_id,
    epoch(txn_timestamp)::BIGINT AS epoch_seconds,
    strftime(txn_timestamp, '%Y-%m-%d %H:%M:%S') AS time_1,
    strftime(txn_timestamp, '%m/%d/%Y %H:%M') AS time_2,
    strftime(txn_timestamp, '%Y/%m/%d') AS time_3,
    strftime(txn_timestamp, '%d-%b-%Y %H:%M:%S') AS time_4,
    coalesce(
        try(round(quantity * price::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE),
        round(quantity * price::VARCHAR::DECIMAL(38, 8), 2)::DOUBLE
    ) AS line_revenue,
    customer_location
FROM {{silver_build}}
