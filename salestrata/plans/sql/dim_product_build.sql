SELECT
    product_id, min(txn_timestamp::DATE) AS first_sale, max(txn_timestamp::DATE) AS last_sale,
    first(price ORDER BY txn_timestamp DESC NULLS LAST, transaction_id DESC)
        FILTER (price IS NOT NULL) AS latest_price,
    any_value(median_price) AS median_price
FROM {{stream_silver_clean}}
LEFT JOIN {{product_medians}} USING (product_id)
WHERE product_id IS NOT NULL
GROUP BY product_id
