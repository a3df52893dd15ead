SELECT
    *,
    list_sum([
        (((customer_bucket >> i) & 1) * 2 + ((product_bucket >> i) & 1)) << (2 * i) FOR i IN range(8)
    ])::INTEGER AS z_value
FROM (
    SELECT
        transaction_id, customer_id, product_id,
        (256 * (rank() OVER (ORDER BY customer_id NULLS FIRST) - 1) // count(*) OVER ())::INTEGER
            AS customer_bucket,
        (256 * (rank() OVER (ORDER BY product_id NULLS FIRST) - 1) // count(*) OVER ())::INTEGER
            AS product_bucket
    FROM {{silver_build}}
)
