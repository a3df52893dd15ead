-- Steps through each customer's loads, carrying along the state that decides the next update.
WITH RECURSIVE offered AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY ingestion_timestamp) AS step
    FROM (
        SELECT *
        FROM customer_updates
        QUALIFY row_number() OVER (
            PARTITION BY customer_id, ingestion_timestamp
            ORDER BY update_ts DESC, customer_location NULLS LAST
        ) = 1
    )
),
states AS (
    SELECT
        offered.customer_id, 0::BIGINT AS step, false AS applied,
        (
            SELECT max(valid_from)
            FROM customer_versions AS stored
            WHERE stored.customer_id = offered.customer_id
        ) AS latest_start,
        present.customer_id IS NOT NULL AS has_current,
        present.customer_location AS location
    FROM offered
    LEFT JOIN {{current_versions}} AS present ON offered.customer_id = present.customer_id
    WHERE offered.step = 1
    UNION ALL
    SELECT
        offered.customer_id, offered.step,
        coalesce(update_ts > latest_start, true)
            AND (NOT has_current OR coalesce(customer_location <> location, false)) AS applies,
        CASE WHEN applies THEN update_ts ELSE latest_start END,
        has_current OR applies,
        CASE WHEN applies THEN customer_location ELSE location END
    FROM states
    JOIN offered ON states.customer_id = offered.customer_id AND offered.step = states.step + 1
),
added AS (SELECT customer_id, location, latest_start FROM states WHERE applied),
closing AS (SELECT customer_id, min(latest_start) AS closed_at FROM added GROUP BY customer_id)
SELECT
    stored.customer_id, customer_location, valid_from,
    strftime(coalesce(closed_at, valid_to), '%Y-%m-%d %H:%M:%S') AS valid_to,
    is_current AND closed_at IS NULL AS is_current
FROM customer_versions AS stored
LEFT JOIN closing ON stored.customer_id = closing.customer_id AND stored.is_current
UNION ALL
SELECT
    *,
    strftime(lead(latest_start, 1, TIMESTAMP '9999-12-31') OVER history, '%Y-%m-%d %H:%M:%S'),
    lead(latest_start) OVER history IS NULL
FROM added
WINDOW history AS (PARTITION BY customer_id ORDER BY latest_start)
