SELECT r.response_id, r.site_id, outcome, CAST(greatest(end_date - start_date + 1, 0) AS INTEGER) AS days_asked,
       CAST(count(DISTINCT date) FILTER (
           date BETWEEN start_date AND end_date AND precipitation_sum IS NOT NULL
       ) AS INTEGER) AS days_known
FROM {{weather_arrays}} r
LEFT JOIN {{scan_weather_json}} USING (response_id)
GROUP BY ALL
