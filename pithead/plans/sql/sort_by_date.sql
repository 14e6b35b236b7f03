SELECT *, row_number() OVER (ORDER BY date, mine_id, site_id) AS position
FROM {{production_metrics_daily}}
ORDER BY position
