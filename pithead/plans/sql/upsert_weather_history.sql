SELECT * EXCLUDE (entry_no)
FROM (SELECT * FROM {{known_weather}} UNION ALL BY NAME SELECT * FROM {{scan_weather_json}})
QUALIFY row_number() OVER (PARTITION BY site_id, date ORDER BY response_id DESC NULLS LAST, entry_no DESC) = 1
