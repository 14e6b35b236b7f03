SELECT *, row_number() OVER (ORDER BY date, mine_id, log_id) AS row_no FROM production_logs
