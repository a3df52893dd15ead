SELECT
    *, CASE WHEN quantity IS NULL THEN 'null_quantity' ELSE 'non_positive_quantity' END AS reason
FROM landed_transactions
WHERE coalesce(quantity, 0) <= 0
UNION ALL
SELECT *, 'duplicate'
FROM landed_transactions
WHERE quantity > 0
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_timestamp) > 1
