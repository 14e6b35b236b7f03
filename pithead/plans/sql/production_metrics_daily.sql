WITH fleet AS (
    SELECT site_id, date, avg(equipment_utilization) AS equipment_utilization, sum(fuel_total) AS fuel
    FROM {{machine_daily_usage}}
    GROUP BY ALL
)
SELECT site_id, date, mine_id, CAST(tons AS DOUBLE) AS total_production_daily, average_quality_grade,
       equipment_utilization, fuel / nullif(tons, 0) AS fuel_efficiency,
       coalesce(precipitation_sum, 0) AS rainfall_mm,
       CASE WHEN precipitation_sum > 0 THEN round(tons - avg(tons) OVER recent, 6) ELSE 0 END AS weather_impact
FROM {{mine_days}}
LEFT JOIN fleet USING (site_id, date)
LEFT JOIN {{known_weather}} USING (site_id, date)
WINDOW recent AS (PARTITION BY site_id, mine_id ORDER BY date ROWS 2 PRECEDING)
