-- Stopping and restarting changes nothing.
SELECT * FROM {{bronze_to_gold_run}}
