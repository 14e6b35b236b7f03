-- A refresh must equal a rebuild from the corrected logs.
WITH corrected AS {{upsert_production_logs}}
SELECT * FROM (WITH production_logs AS (SELECT * FROM corrected) SELECT * FROM {{production_metrics_daily}})
