SELECT response_id, site_id, CAST(len(times) AS INTEGER) AS entry_count
FROM {{weather_arrays}}
WHERE outcome IN ('ok', 'empty')
