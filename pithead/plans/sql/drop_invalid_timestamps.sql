SELECT site_id, equipment_id, reading_time, status, fuel_consumption
FROM {{typed_readings}}
WHERE reading_time IS NOT NULL
