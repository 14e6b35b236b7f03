SELECT 'production_logs' AS table_name, count(*) AS row_count FROM production_logs
UNION ALL SELECT 'equipment_sensors', count(*) FROM equipment_sensors
UNION ALL SELECT 'weather_daily', count(*) FROM weather_daily
UNION ALL SELECT 'daily_metrics', count(*) FROM {{production_metrics_daily}}
