SELECT
    from_location, to_location, count(*) AS moves, count(DISTINCT customer_id) AS customers,
    avg(stay_days) AS mean_stay_days
FROM (
    SELECT
        customer_id, lag(customer_location) OVER history AS from_location,
        customer_location AS to_location,
        (epoch_us(valid_from) - epoch_us(lag(valid_from) OVER history)) / 86400e6 AS stay_days
    FROM customer_versions
    WINDOW history AS (PARTITION BY customer_id ORDER BY valid_from)
)
WHERE from_location <> to_location
GROUP BY ALL
