SELECT
    filter_id,
    count(fact.total_quantity) AS fact_rows,
    coalesce(sum(fact.total_quantity), 0)::BIGINT AS total_quantity,
    sum(fact.total_revenue) AS total_revenue
FROM report_filters AS request
LEFT JOIN {{fact_sales_build}} AS fact
    ON (date_from IS NULL OR sales_date >= date_from)
    AND (date_to IS NULL OR sales_date <= date_to)
    AND (request.customer_id IS NULL OR request.customer_id = fact.customer_id)
    AND (request.product_id IS NULL OR request.product_id = fact.product_id)
GROUP BY filter_id
