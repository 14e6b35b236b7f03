-- The valid readings, with the fault of their clock if it has one.
SELECT *, CASE WHEN reading_time < received_at - INTERVAL 365 DAYS THEN 'behind'
               WHEN reading_time > received_at + INTERVAL 1 HOUR THEN 'ahead' END AS clock
FROM {{valid_readings}}
