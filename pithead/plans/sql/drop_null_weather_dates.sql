SELECT site_id, date, temperature_2m_mean, precipitation_sum FROM {{weather_entries}} WHERE date IS NOT NULL
