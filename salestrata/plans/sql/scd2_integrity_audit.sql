SELECT customer_id, valid_from, problem
FROM (
    SELECT
        customer_id, valid_from,
        unnest([
            CASE WHEN valid_to <= valid_from THEN 'empty_interval' END,
            CASE WHEN valid_from > max(valid_to) OVER earlier THEN 'gap' END,
            CASE WHEN valid_from < max(valid_to) OVER earlier THEN 'overlap' END,
            CASE WHEN is_current <> (valid_to = TIMESTAMP '9999-12-31') THEN 'flag_mismatch' END,
            CASE WHEN is_current AND valid_from < max(valid_from) OVER whole
                THEN 'superseded_current' END,
            CASE WHEN valid_from = max(valid_from) OVER whole AND NOT bool_or(is_current) OVER whole
                THEN 'no_current' END,
            CASE WHEN count(*) OVER earlier > 0
                AND customer_location IS NOT DISTINCT FROM last_value(customer_location) OVER earlier
                THEN 'repeated_location' END
        ]) AS problem
    FROM customer_versions
    WINDOW
        whole AS (PARTITION BY customer_id),
        earlier AS (
            PARTITION BY customer_id ORDER BY valid_from
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )
)
WHERE problem IS NOT NULL
