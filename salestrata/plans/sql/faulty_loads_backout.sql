WITH sendings AS (
    SELECT *, ingestion_timestamp >= '2023-12-04' AND ingestion_timestamp < '2023-12-11' AS faulty
    FROM {{typed_transactions}}
    WHERE quantity > 0 AND NOT delivered
),
stored AS (
    SELECT *, ingestion_timestamp IN (SELECT ingestion_timestamp FROM sendings WHERE faulty) AS faulty
    FROM {{silver_build}}
),
medians AS (
    SELECT product_id, list_sort(list(price))[(count(*) + 1) // 2] AS median_price
    FROM sendings
    WHERE NOT faulty AND price IS NOT NULL
    GROUP BY product_id
),
sales AS (
    SELECT
        txn_timestamp, customer_id, product_id, quantity, price,
        CASE WHEN faulty THEN 'removed' ELSE 'kept' END AS fate
    FROM stored
    UNION ALL
    SELECT
        txn_timestamp, customer_id, sendings.product_id, quantity, coalesce(price, median_price),
        'restored'
    FROM sendings
    LEFT JOIN medians ON sendings.product_id = medians.product_id
    WHERE NOT faulty AND transaction_id IN (SELECT transaction_id FROM stored WHERE faulty)
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_timestamp) = 1
)
SELECT
    txn_timestamp::DATE AS sales_date,
    count(*) FILTER (fate = 'removed') AS removed_rows,
    count(*) FILTER (fate = 'restored') AS restored_rows,
    count(*) FILTER (fate <> 'removed') AS silver_rows,
    count(DISTINCT (customer_id, product_id)) FILTER (fate <> 'removed') AS fact_rows,
    coalesce(sum(quantity) FILTER (fate <> 'removed'), 0)::BIGINT AS total_quantity,
    coalesce(sum(quantity * price) FILTER (fate <> 'removed'), 0) AS total_revenue
FROM sales
GROUP BY sales_date
