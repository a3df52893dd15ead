SELECT customer_id, customer_location, update_ts, 'upstream' AS origin FROM customer_updates
UNION ALL
SELECT customer_id, customer_location, TIMESTAMP '2024-07-15', 'new_buyer'
FROM {{typed_transactions}} ANTI JOIN customer_versions USING (customer_id)
WHERE delivered AND customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY txn_timestamp DESC NULLS LAST, transaction_id DESC
) = 1
