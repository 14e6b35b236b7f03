SELECT site_id, date, equipment_id, fuel_total FROM {{machine_daily_usage}}
