SELECT *, CAST(row_number() OVER (PARTITION BY site_id ORDER BY log_id) AS INTEGER) AS row_no
FROM production_logs
QUALIFY row_no <= 5
