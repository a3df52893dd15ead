WITH landed AS (SELECT * FROM {{typed_transactions}} WHERE NOT delivered),
loads AS (
    SELECT
        ingestion_timestamp,
        max(max(txn_timestamp) FILTER (txn_timestamp <= ingestion_timestamp)) OVER (
            ORDER BY ingestion_timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS high_mark
    FROM landed
    GROUP BY ingestion_timestamp
)
SELECT transaction_id, ingestion_timestamp, txn_timestamp, high_mark
FROM landed
JOIN loads USING (ingestion_timestamp)
WHERE txn_timestamp < high_mark - INTERVAL 7 DAY
