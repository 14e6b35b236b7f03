SELECT site_id, equipment_id, reading_time, fuel_consumption,
       median(fuel_consumption) OVER (PARTITION BY site_id, equipment_id) AS median_fuel,
       CASE WHEN fuel_consumption > 3 * median_fuel THEN 'high' WHEN fuel_consumption < median_fuel / 3 THEN 'low' END
           AS direction
FROM {{valid_readings}}
WHERE status = 'active' AND fuel_consumption IS NOT NULL
QUALIFY median_fuel > 0 AND direction IS NOT NULL
