SELECT
    transaction_id,
    count(*) AS row_count,
    count(DISTINCT ingestion_timestamp) AS load_count,
    min(ingestion_timestamp) AS first_load,
    max(ingestion_timestamp) AS last_load,
    count(DISTINCT (customer_id, product_id, txn_timestamp, quantity, price, customer_location))
        AS variant_count,
    concat_ws(
        ',',
        CASE WHEN count(DISTINCT [customer_id]) > 1 THEN 'customer_id' END,
        CASE WHEN count(DISTINCT [product_id]) > 1 THEN 'product_id' END,
        CASE WHEN count(DISTINCT [txn_timestamp]) > 1 THEN 'txn_timestamp' END,
        CASE WHEN count(DISTINCT [quantity]) > 1 THEN 'quantity' END,
        CASE WHEN count(DISTINCT [price]) > 1 THEN 'price' END,
        CASE WHEN count(DISTINCT [customer_location]) > 1 THEN 'customer_location' END
    ) AS differing_columns
FROM landed_transactions
GROUP BY transaction_id
HAVING count(*) > 1
