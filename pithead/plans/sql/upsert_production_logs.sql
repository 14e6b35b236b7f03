SELECT log_id, site_id, date, mine_id, shift, tons_extracted, quality_grade
FROM (SELECT * FROM production_logs UNION ALL BY NAME SELECT * FROM {{checked_changes}} WHERE NOT void)
QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY batch_id DESC NULLS LAST, change_id DESC) = 1
