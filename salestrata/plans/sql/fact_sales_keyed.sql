SELECT
    strftime(txn_timestamp, '%Y%m%d')::INTEGER AS date_key, customer_id, customer_key, product_id,
    sum(quantity)::BIGINT AS total_quantity, sum(quantity * price) AS total_revenue
FROM {{sales_with_version}}
LEFT JOIN {{customer_surrogate_keys}} USING (customer_id, valid_from)
GROUP BY ALL
