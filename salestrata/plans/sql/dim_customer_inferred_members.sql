WITH histories AS (
    SELECT
        customer_id, bool_or(is_current) AS has_current,
        greatest(
            max(valid_to) FILTER (valid_to < TIMESTAMP '9999-12-31'),
            max(valid_from) + INTERVAL 1 MICROSECOND
        ) AS free_from
    FROM customer_versions
    GROUP BY customer_id
)
SELECT * REPLACE (strftime(valid_to, '%Y-%m-%d %H:%M:%S') AS valid_to) FROM customer_versions
UNION ALL
SELECT
    sales.customer_id,
    first(customer_location ORDER BY txn_timestamp DESC NULLS LAST, transaction_id DESC),
    greatest(least(min(txn_timestamp), TIMESTAMP '2024-07-15'), free_from),
    '9999-12-31 00:00:00', true
FROM {{silver_build}} AS sales
LEFT JOIN histories ON sales.customer_id = histories.customer_id
WHERE has_current IS NOT TRUE
GROUP BY sales.customer_id, free_from
