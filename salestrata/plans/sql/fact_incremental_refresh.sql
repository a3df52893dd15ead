SELECT
    sales_date, customer_id, product_id,
    sum(quantity)::BIGINT AS total_quantity, sum(quantity * price) AS total_revenue,
    bool_or(bool_or(delivered)) OVER (PARTITION BY sales_date) AS refreshed
FROM (
    SELECT *, false AS delivered, txn_timestamp::DATE AS sales_date FROM {{silver_build}}
    UNION ALL
    SELECT *, txn_timestamp::DATE FROM {{silver_with_delivery}} WHERE delivered
)
GROUP BY sales_date, customer_id, product_id
