SELECT
    past.customer_id, past.valid_from, past.customer_location AS location_then,
    present.customer_location AS location_now, present.customer_id IS NOT NULL AS has_current
FROM customer_versions AS past
LEFT JOIN {{current_versions}} AS present ON past.customer_id = present.customer_id
WHERE past.valid_from <= TIMESTAMP '2024-01-01' AND TIMESTAMP '2024-01-01' < past.valid_to
QUALIFY row_number() OVER (PARTITION BY past.customer_id ORDER BY past.valid_from DESC) = 1
