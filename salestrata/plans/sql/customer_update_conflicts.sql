SELECT
    ingestion_timestamp, customer_id,
    count(*) AS row_count,
    count(DISTINCT (update_ts, customer_location)) AS distinct_updates,
    max(update_ts) AS latest_update,
    CASE
        WHEN distinct_updates = 1 THEN 'copies'
        WHEN count(DISTINCT [customer_location]) FILTER (update_ts = latest) > 1 THEN 'tie'
        ELSE 'sequence'
    END AS conflict_kind
FROM (
    SELECT *, max(update_ts) OVER (PARTITION BY ingestion_timestamp, customer_id) AS latest
    FROM customer_updates
)
GROUP BY ingestion_timestamp, customer_id
HAVING count(*) > 1
