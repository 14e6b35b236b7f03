-- The dated entries of the one answer that each site gets.
SELECT * FROM {{scan_weather_json}} WHERE response_id IN (SELECT response_id FROM {{answered_requests}})
