SELECT site_id, date, m.mine_id, CAST(tons AS DOUBLE) AS total_production_daily, average_quality_grade,
       e.equipment_id, equipment_utilization, fuel_efficiency, coalesce(precipitation_sum, 0) AS rainfall_mm,
       CASE WHEN precipitation_sum > 0 THEN round(tons - avg(tons) OVER recent, 6) ELSE 0 END AS weather_impact
FROM {{mine_days}} m
LEFT JOIN {{machine_daily_usage}} e USING (site_id, date)
LEFT JOIN {{fuel_efficiency_pairs}} r USING (site_id, date)
LEFT JOIN {{known_weather}} USING (site_id, date)
WINDOW recent AS (
    PARTITION BY site_id ORDER BY date, m.mine_id, e.equipment_id, r.equipment_id, r.mine_id ROWS 2 PRECEDING
)
