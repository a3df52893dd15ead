SELECT
    filled.product_id,
    count(*) AS transactions,
    count(*) FILTER (own.price IS NULL) AS missing_prices,
    max(filled.price) FILTER (own.price IS NULL) AS fill_price,
    sum(filled.quantity * filled.price) FILTER (own.price IS NULL) AS filled_revenue,
    sum(filled.quantity * filled.price) AS total_revenue
FROM {{silver_build}} AS filled
JOIN {{stream_silver_clean}} AS own USING (transaction_id)
GROUP BY filled.product_id
HAVING missing_prices > 0
