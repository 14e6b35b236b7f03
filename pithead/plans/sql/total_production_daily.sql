SELECT site_id, date, mine_id, total_production_daily FROM {{daily_production}}
