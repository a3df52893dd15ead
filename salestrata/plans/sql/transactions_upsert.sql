WITH target AS (
    SELECT *
    FROM landed_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_timestamp DESC) = 1
),
changes AS (
    SELECT * FROM incoming_transactions
    EXCEPT
    SELECT * EXCLUDE (ingestion_timestamp) FROM target
)
SELECT *, 'kept' AS action FROM target ANTI JOIN changes USING (transaction_id)
UNION ALL
SELECT
    *, TIMESTAMP '2024-07-15',
    CASE WHEN transaction_id IN (SELECT transaction_id FROM target) THEN 'updated' ELSE 'inserted' END
FROM changes
