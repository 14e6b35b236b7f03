SELECT site_id, equipment_id, timestamp, reading_time FROM {{typed_readings}}
