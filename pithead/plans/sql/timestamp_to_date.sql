SELECT site_id, equipment_id, reading_time, date FROM {{valid_readings}}
