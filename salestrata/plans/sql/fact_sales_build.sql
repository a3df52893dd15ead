SELECT
    txn_timestamp::DATE AS sales_date, customer_id, product_id,
    sum(quantity)::BIGINT AS total_quantity, sum(quantity * price) AS total_revenue
FROM {{silver_build}}
GROUP BY ALL
