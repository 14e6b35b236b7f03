-- Each known site's weather range, with the latest response recorded for it.
SELECT *
FROM {{weather_date_range}}
JOIN sites USING (site_id)
LEFT JOIN weather_responses USING (site_id, start_date, end_date)
QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY response_id DESC) = 1
