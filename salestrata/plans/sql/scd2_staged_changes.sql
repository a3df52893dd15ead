WITH changes AS (
    SELECT
        customer_id, new_location AS customer_location, update_ts, update_ts AS valid_from,
        '9999-12-31 00:00:00' AS valid_to, true AS is_current,
        CASE WHEN outcome = 'changed' THEN customer_id END AS dim_customer_id
    FROM {{scd2_change_preview}}
    WHERE outcome IN ('new', 'changed')
)
SELECT customer_id AS merge_key, * FROM changes
UNION ALL
SELECT NULL, * FROM changes WHERE dim_customer_id IS NOT NULL
