SELECT
    transaction_id, ingestion_timestamp, landed.txn_timestamp AS raw_text, pattern_no,
    parsed AS txn_timestamp
FROM landed_transactions AS landed
LEFT JOIN {{parsed_times}} AS times ON landed.txn_timestamp = times.raw_text
