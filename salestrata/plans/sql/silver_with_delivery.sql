-- Silver rebuilt from the landed and the delivered rows together.
WITH kept AS (SELECT * FROM {{typed_transactions}} WHERE quantity > 0)
SELECT kept.* REPLACE (coalesce(price, median_price) AS price)
FROM kept
LEFT JOIN (
    SELECT product_id, list_sort(list(price))[(count(*) + 1) // 2] AS median_price
    FROM kept
    WHERE price IS NOT NULL
    GROUP BY product_id
) AS medians ON kept.product_id = medians.product_id
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY delivered, ingestion_timestamp) = 1
