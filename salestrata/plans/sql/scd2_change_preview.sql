SELECT
    updates.customer_id, updates.customer_location AS new_location, update_ts,
    present.customer_location AS current_location,
    CASE
        WHEN EXISTS (
            SELECT 1
            FROM customer_versions AS stored
            WHERE stored.customer_id = updates.customer_id AND stored.valid_from >= update_ts
        ) THEN 'stale'
        WHEN present.customer_id IS NULL THEN 'new'
        WHEN new_location IS NOT DISTINCT FROM current_location THEN 'same'
        WHEN new_location IS NULL OR current_location IS NULL THEN 'null_location'
        ELSE 'changed'
    END AS outcome
FROM {{latest_updates}} AS updates
LEFT JOIN {{current_versions}} AS present ON updates.customer_id = present.customer_id
