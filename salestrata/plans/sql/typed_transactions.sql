-- All landed and delivered rows, with the time parsed and every kind of missing price as null.
SELECT
    transaction_id, customer_id, product_id, parsed AS txn_timestamp, quantity,
    CASE WHEN isfinite(price) THEN price END AS price,
    customer_location, ingestion_timestamp, delivered
FROM (
    SELECT *, false AS delivered FROM landed_transactions
    UNION ALL
    SELECT *, TIMESTAMP '2024-07-15', true FROM incoming_transactions
) AS sent
LEFT JOIN {{parsed_times}} AS times ON sent.txn_timestamp = times.raw_text
