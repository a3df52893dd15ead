WITH clean AS (SELECT * FROM {{silver_with_delivery}}),
fact AS (SELECT * FROM {{fact_with_delivery}}),
buyers AS (
    SELECT customer_id, customer_location
    FROM clean
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY txn_timestamp DESC NULLS LAST, transaction_id DESC
    ) = 1
),
dimension AS (
    SELECT customer_id FROM buyers
    UNION ALL
    SELECT updates.customer_id
    FROM {{latest_updates}} AS updates
    LEFT JOIN buyers ON updates.customer_id = buyers.customer_id
    WHERE buyers.customer_id IS NULL
        OR update_ts > TIMESTAMP '2024-07-15' AND updates.customer_location <> buyers.customer_location
),
calendar AS (SELECT coalesce(max(sales_date) - min(sales_date) + 1, 0) AS days FROM fact)
SELECT
    'bronze_transactions' AS table_name, count(*) AS row_count,
    count(DISTINCT transaction_id) AS key_count,
    NULL::BIGINT AS total_quantity, NULL::DOUBLE AS total_revenue
FROM {{bronze_append}}
UNION ALL
SELECT
    'silver_transactions', count(*), count(DISTINCT transaction_id),
    sum(quantity)::BIGINT, sum(quantity * price)
FROM clean
UNION ALL
SELECT 'dim_customer', count(*), count(DISTINCT customer_id), NULL, NULL FROM dimension
UNION ALL
SELECT
    'fact_sales', count(*), count(DISTINCT sales_date),
    sum(total_quantity)::BIGINT, sum(total_revenue)
FROM fact
UNION ALL
SELECT 'dim_date', days, days, NULL, NULL FROM calendar
