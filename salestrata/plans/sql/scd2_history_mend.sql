WITH starts AS (
    SELECT customer_id, customer_location, valid_from
    FROM customer_versions
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY valid_from)
    QUALIFY row_number() OVER in_order = 1
        OR customer_location IS DISTINCT FROM lag(customer_location) OVER in_order
)
SELECT
    *,
    strftime(lead(valid_from, 1, TIMESTAMP '9999-12-31') OVER history, '%Y-%m-%d %H:%M:%S')
        AS valid_to,
    lead(valid_from) OVER history IS NULL AS is_current
FROM starts
WINDOW history AS (PARTITION BY customer_id ORDER BY valid_from)
