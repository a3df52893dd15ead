WITH located AS (SELECT * FROM customer_updates WHERE customer_location IS NOT NULL),
points AS (
    SELECT customer_id, customer_location, valid_from
    FROM (
        SELECT customer_id, customer_location, update_ts AS valid_from, 1 AS precedence FROM located
        UNION ALL
        SELECT customer_id, customer_location, valid_from, 2
        FROM customer_versions SEMI JOIN located USING (customer_id)
    )
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, valid_from ORDER BY precedence, customer_location
    ) = 1
),
starts AS (
    SELECT *
    FROM points
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY valid_from)
    QUALIFY row_number() OVER in_order = 1
        OR customer_location IS DISTINCT FROM lag(customer_location) OVER in_order
)
SELECT * REPLACE (strftime(valid_to, '%Y-%m-%d %H:%M:%S') AS valid_to)
FROM customer_versions ANTI JOIN located USING (customer_id)
UNION ALL
SELECT
    *,
    strftime(lead(valid_from, 1, TIMESTAMP '9999-12-31') OVER history, '%Y-%m-%d %H:%M:%S'),
    lead(valid_from) OVER history IS NULL
FROM starts
WINDOW history AS (PARTITION BY customer_id ORDER BY valid_from)
