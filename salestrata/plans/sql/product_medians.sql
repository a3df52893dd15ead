-- Each product's lower median over its valid landed rows, repeats included.
SELECT product_id, list_sort(list(price))[(count(*) + 1) // 2] AS median_price
FROM landed_transactions
WHERE quantity > 0 AND isfinite(price)
GROUP BY product_id
