SELECT site_id, date, mine_id, total_production_daily, coalesce(precipitation_sum, 0) AS rainfall_mm
FROM {{join_weather}}
