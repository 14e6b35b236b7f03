SELECT site_id, date, precipitation_sum AS rainfall_mm FROM {{known_weather}}
