WITH bronze AS (
    SELECT
        txn_timestamp::DATE AS sales_date, count(*) AS bronze_rows,
        count(*) FILTER (coalesce(quantity, 0) <= 0) AS invalid_rows
    FROM {{typed_transactions}}
    WHERE NOT delivered
    GROUP BY ALL
),
silver AS (
    SELECT
        txn_timestamp::DATE AS sales_date, count(*) AS row_count, sum(quantity) AS quantity,
        sum(quantity * price) AS revenue
    FROM {{silver_build}}
    GROUP BY ALL
),
fact AS (
    SELECT
        sales_date, count(*) AS row_count, sum(total_quantity) AS quantity,
        sum(total_revenue) AS revenue
    FROM {{fact_sales_build}}
    GROUP BY ALL
)
SELECT
    bronze.*,
    bronze_rows - invalid_rows - coalesce(silver.row_count, 0) AS duplicate_rows,
    coalesce(silver.row_count, 0) AS silver_rows,
    coalesce(silver.quantity, 0)::BIGINT AS silver_quantity,
    coalesce(silver.revenue, 0) AS silver_revenue,
    coalesce(fact.row_count, 0) AS fact_rows,
    coalesce(fact.quantity, 0)::BIGINT AS fact_quantity,
    coalesce(fact.revenue, 0) AS fact_revenue
FROM bronze
LEFT JOIN silver ON bronze.sales_date IS NOT DISTINCT FROM silver.sales_date
LEFT JOIN fact ON bronze.sales_date IS NOT DISTINCT FROM fact.sales_date
