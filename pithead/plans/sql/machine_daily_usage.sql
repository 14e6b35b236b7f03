SELECT site_id, date, equipment_id, count(*) AS reading_count,
       count(*) FILTER (status = 'active') / count(*) * 100 AS equipment_utilization,
       coalesce(sum(fuel_consumption), 0) AS fuel_total
FROM {{valid_readings}}
GROUP BY ALL
