-- The one version per customer that counts as the present one.
SELECT *
FROM customer_versions
WHERE is_current
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY valid_from DESC) = 1
