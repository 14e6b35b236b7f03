SELECT * FROM {{total_production_daily}} LEFT JOIN {{known_weather}} USING (site_id, date)
