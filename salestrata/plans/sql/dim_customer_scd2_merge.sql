WITH changes AS (SELECT * FROM {{scd2_change_preview}} WHERE outcome IN ('new', 'changed'))
SELECT
    stored.customer_id, customer_location, valid_from,
    strftime(coalesce(update_ts, valid_to), '%Y-%m-%d %H:%M:%S') AS valid_to,
    is_current AND update_ts IS NULL AS is_current
FROM customer_versions AS stored
LEFT JOIN changes ON stored.customer_id = changes.customer_id AND stored.is_current
UNION ALL
SELECT customer_id, new_location, update_ts, '9999-12-31 00:00:00', true FROM changes
