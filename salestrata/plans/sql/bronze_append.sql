SELECT * FROM landed_transactions
UNION ALL
SELECT *, TIMESTAMP '2024-07-15' FROM incoming_transactions
