-- The one update per customer that counts when the feed is merged as a single batch.
SELECT *
FROM customer_updates
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY update_ts DESC, customer_location NULLS LAST
) = 1
