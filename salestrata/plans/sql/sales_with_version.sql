-- Silver rows with the start and location of the customer version in force at the sale.
SELECT sales.*, versions.valid_from, versions.customer_location AS location_at_sale
FROM {{silver_build}} AS sales
LEFT JOIN customer_versions AS versions
    ON sales.customer_id = versions.customer_id
    AND versions.valid_from <= sales.txn_timestamp
    AND sales.txn_timestamp < versions.valid_to
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY versions.valid_from DESC) = 1
