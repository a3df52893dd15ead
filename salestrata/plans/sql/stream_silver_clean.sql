SELECT * EXCLUDE (delivered)
FROM {{typed_transactions}}
WHERE quantity > 0 AND NOT delivered
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_timestamp) = 1
