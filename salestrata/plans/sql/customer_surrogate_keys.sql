SELECT
    row_number() OVER (ORDER BY valid_from, customer_id) AS customer_key,
    customer_id, valid_from,
    (row_number() OVER (PARTITION BY customer_id ORDER BY valid_from))::INTEGER AS version_no,
    customer_location
FROM customer_versions
