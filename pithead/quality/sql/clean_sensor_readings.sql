SELECT site_id, timestamp AS raw_timestamp, reading_time, date, equipment_id, status, fuel_consumption,
       CASE WHEN reading_time IS NULL THEN 'bad_timestamp' WHEN equipment_id IS NULL THEN 'no_equipment' END
           AS reject_reason
FROM {{typed_readings}}
