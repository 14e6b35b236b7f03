-- Every raw reading with its wall-clock time and date, and without NaN.
SELECT site_id, timestamp, equipment_id, status, received_at,
       CASE WHEN NOT isnan(fuel_consumption) THEN fuel_consumption END AS fuel_consumption,
       TRY_CAST(regexp_extract(
           timestamp, '^ *(\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d{1,6})?)(?:Z|[+-]\d\d:\d\d)? *$', 1
       ) AS TIMESTAMP) AS reading_time,
       CAST(reading_time AS DATE) AS date
FROM equipment_sensors
