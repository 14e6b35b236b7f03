SELECT site_id, date,
       CASE WHEN NOT isnan(temperature_2m_mean) THEN temperature_2m_mean END AS temperature_2m_mean,
       CASE WHEN NOT isnan(precipitation_sum) THEN precipitation_sum END AS precipitation_sum
FROM weather_daily
