WITH equipment_sensors AS (SELECT *, NULL AS received_at FROM {{sensor_records}}),
days AS (SELECT site_id, date, count(*) AS logs, count(DISTINCT mine_id) AS m FROM {{dumped_logs}} GROUP BY ALL),
fleets AS (SELECT site_id, date, count(DISTINCT equipment_id) AS e FROM {{valid_readings}} GROUP BY ALL),
loaded AS (
    SELECT site_id, sum(logs) AS log_rows, sum(coalesce(m * m * e * e, m)) AS output_rows
    FROM days LEFT JOIN fleets USING (site_id, date)
    GROUP BY ALL
),
counts AS (
    SELECT *
    FROM loaded
    LEFT JOIN (SELECT site_id, count(*) AS sensor_rows FROM equipment_sensors GROUP BY ALL) USING (site_id)
    LEFT JOIN (SELECT site_id, count(*) AS weather_rows FROM {{fetched_weather}} GROUP BY ALL) USING (site_id)
)
SELECT site_id, CASE WHEN log_rows IS NULL THEN 'skipped' ELSE 'loaded' END AS outcome,
       CAST(coalesce(log_rows, 0) AS BIGINT) AS log_rows, coalesce(sensor_rows, 0) AS sensor_rows,
       coalesce(weather_rows, 0) AS weather_rows, CAST(coalesce(output_rows, 0) AS BIGINT) AS output_rows
FROM (SELECT DISTINCT site_id FROM dump_files)
LEFT JOIN counts USING (site_id)
