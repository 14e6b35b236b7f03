WITH equipment_sensors AS (SELECT * REPLACE (file_id AS site_id), NULL AS received_at FROM {{sensor_records}}),
counts AS (
    SELECT site_id AS file_id, count(*) AS records, count(reading_time) AS times, count(equipment_id) AS ids,
           count(fuel_consumption) AS fuels
    FROM {{typed_readings}}
    GROUP BY ALL
),
headers AS (
    SELECT file_id, site_id, header, list_filter(
        ['equipment_id', 'fuel_consumption', 'status', 'timestamp'], lambda name: NOT list_contains(header, name)
    ) AS lacking
    FROM {{sensor_file_cells}}
)
SELECT file_id, site_id,
       CASE WHEN header IS NULL THEN 'empty' WHEN len(lacking) > 0 THEN 'bad_header' ELSE 'accepted' END AS outcome,
       CASE WHEN len(lacking) > 0 THEN array_to_string(lacking, ',') END AS missing_columns,
       coalesce(records, 0) AS record_count, coalesce(records - times, 0) AS bad_timestamps,
       coalesce(records - ids, 0) AS missing_ids, coalesce(records - fuels, 0) AS missing_fuel
FROM headers
LEFT JOIN counts USING (file_id)
