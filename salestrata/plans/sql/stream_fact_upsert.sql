-- The grouping of loads into micro-batches changes nothing.
SELECT * FROM {{fact_sales_build}}
