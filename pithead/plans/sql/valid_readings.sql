SELECT * FROM {{typed_readings}} WHERE reading_time IS NOT NULL AND equipment_id IS NOT NULL
