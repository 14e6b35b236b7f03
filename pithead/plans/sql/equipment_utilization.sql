SELECT site_id, date, equipment_id, equipment_utilization FROM {{machine_daily_usage}}
