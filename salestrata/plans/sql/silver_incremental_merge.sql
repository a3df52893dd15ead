SELECT * FROM {{silver_build}}
UNION ALL
SELECT * EXCLUDE (delivered) FROM {{silver_with_delivery}} WHERE delivered
