SELECT
    later.sales_date, later.customer_id, later.product_id,
    CASE WHEN earlier.total_quantity IS NULL THEN 'added' ELSE 'restated' END AS change_kind,
    earlier.total_quantity AS old_quantity, later.total_quantity AS new_quantity,
    earlier.total_revenue AS old_revenue, later.total_revenue AS new_revenue
FROM {{fact_with_delivery}} AS later
LEFT JOIN {{fact_sales_build}} AS earlier
    ON earlier.sales_date IS NOT DISTINCT FROM later.sales_date
    AND earlier.customer_id IS NOT DISTINCT FROM later.customer_id
    AND earlier.product_id IS NOT DISTINCT FROM later.product_id
WHERE earlier.total_quantity IS DISTINCT FROM later.total_quantity
    OR (earlier.total_revenue IS NULL) <> (later.total_revenue IS NULL)
    OR abs(earlier.total_revenue - later.total_revenue) > 0.005
