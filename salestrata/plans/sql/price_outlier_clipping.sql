WITH RECURSIVE passes AS (
    SELECT
        transaction_id, product_id, price, 0 AS round_no, NULL::DOUBLE AS round_mean,
        false AS removed
    FROM {{stream_silver_clean}}
    WHERE product_id IS NOT NULL AND price IS NOT NULL
    UNION ALL
    SELECT
        transaction_id, product_id, price, round_no + 1, avg(price) OVER product,
        coalesce(
            abs(price - avg(price) OVER product) > 3 * stddev_samp(price) OVER product + 0.001, false
        )
    FROM passes
    WHERE NOT removed AND round_no < 10
    WINDOW product AS (PARTITION BY product_id)
)
SELECT * EXCLUDE (removed) FROM passes WHERE removed
