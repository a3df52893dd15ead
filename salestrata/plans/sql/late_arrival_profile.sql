SELECT
    *, sum(transactions) OVER (ORDER BY lag_days) / sum(transactions) OVER () AS cumulative_share
FROM (
    SELECT
        (ingestion_timestamp::DATE - txn_timestamp::DATE)::INTEGER AS lag_days,
        count(*) AS transactions, sum(quantity * price) AS revenue
    FROM {{silver_build}}
    WHERE txn_timestamp IS NOT NULL
    GROUP BY ALL
)
