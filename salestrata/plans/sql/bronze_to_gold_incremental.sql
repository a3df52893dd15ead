WITH fact AS (SELECT * FROM {{fact_incremental_refresh}}),
replayed AS (SELECT * FROM {{scd2_replay_loads}}),
dimension AS (
    SELECT customer_id FROM replayed
    UNION ALL
    (SELECT customer_id FROM fact EXCEPT SELECT customer_id FROM replayed WHERE is_current)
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
FROM {{silver_incremental_merge}}
UNION ALL
SELECT 'dim_customer', count(*), count(DISTINCT customer_id), NULL, NULL FROM dimension
UNION ALL
SELECT
    'fact_sales', count(*), count(DISTINCT sales_date),
    sum(total_quantity)::BIGINT, sum(total_revenue)
FROM fact
UNION ALL
SELECT 'dim_date', days, days, NULL, NULL FROM calendar
