SELECT log_id, site_id, mine_id, CAST(date AS DATE) AS date FROM production_logs
