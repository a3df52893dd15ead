SELECT
    customer_id, customer_location, TIMESTAMP '2024-07-15' AS valid_from,
    '9999-12-31 00:00:00' AS valid_to, true AS is_current
FROM {{silver_build}}
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY txn_timestamp DESC NULLS LAST, transaction_id DESC
) = 1
