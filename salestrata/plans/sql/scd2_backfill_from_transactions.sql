WITH sightings AS (
    SELECT customer_id, customer_location, txn_timestamp AS valid_from
    FROM {{silver_build}}
    WHERE customer_id IS NOT NULL AND txn_timestamp IS NOT NULL AND customer_location IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, txn_timestamp ORDER BY transaction_id DESC
    ) = 1
),
starts AS (
    SELECT *
    FROM sightings
    QUALIFY customer_location IS DISTINCT FROM
        lag(customer_location) OVER (PARTITION BY customer_id ORDER BY valid_from)
)
SELECT
    *,
    strftime(lead(valid_from, 1, TIMESTAMP '9999-12-31') OVER history, '%Y-%m-%d %H:%M:%S')
        AS valid_to,
    lead(valid_from) OVER history IS NULL AS is_current
FROM starts
WINDOW history AS (PARTITION BY customer_id ORDER BY valid_from)
