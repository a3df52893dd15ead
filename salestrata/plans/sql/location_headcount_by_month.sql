SELECT month_start::DATE AS month_start, customer_location, count(*) AS customers
FROM (
    SELECT month_start, customer_location
    FROM generate_series(TIMESTAMP '2023-07-01', TIMESTAMP '2024-07-01', INTERVAL 1 MONTH)
        AS months(month_start)
    JOIN customer_versions ON valid_from <= month_start AND month_start < valid_to
    QUALIFY row_number() OVER (PARTITION BY month_start, customer_id ORDER BY valid_from DESC) = 1
)
GROUP BY ALL
