SELECT * FROM {{total_production_daily}} LEFT JOIN {{average_quality_grade}} USING (site_id, date, mine_id)
