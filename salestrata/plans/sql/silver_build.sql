SELECT sales.* REPLACE (coalesce(price, median_price) AS price)
FROM {{stream_silver_clean}} AS sales
LEFT JOIN {{product_medians}} AS medians ON sales.product_id = medians.product_id
