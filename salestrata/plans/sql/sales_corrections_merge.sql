WITH corrections AS (SELECT DISTINCT * FROM {{typed_transactions}} WHERE delivered AND quantity > 0),
merged AS (
    SELECT
        coalesce(sent.txn_timestamp, kept.txn_timestamp) AS sale_time,
        coalesce(sent.customer_id, kept.customer_id) AS customer,
        coalesce(sent.product_id, kept.product_id) AS product,
        coalesce(sent.quantity, kept.quantity) AS units,
        coalesce(sent.price, kept.price) AS unit_price,
        coalesce(sent.customer_location, kept.customer_location) AS place,
        (sale_time, customer, product, units, unit_price, place) IS DISTINCT FROM (
            kept.txn_timestamp, kept.customer_id, kept.product_id, kept.quantity, kept.price,
            kept.customer_location
        ) AS corrected
    FROM {{silver_build}} AS kept
    LEFT JOIN corrections AS sent ON kept.transaction_id = sent.transaction_id
)
SELECT
    sale_time::DATE AS sales_date, customer AS customer_id, product AS product_id,
    sum(units)::BIGINT AS total_quantity, sum(units * unit_price) AS total_revenue,
    count(*) FILTER (corrected) AS corrected_sales
FROM merged
GROUP BY ALL
