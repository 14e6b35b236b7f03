-- The records of the sensor files that have all four needed columns.
WITH named AS (
    SELECT file_id, site_id,
           record[list_position(header, 'timestamp')] AS timestamp,
           record[list_position(header, 'equipment_id')] AS equipment_id,
           record[list_position(header, 'status')] AS status,
           record[list_position(header, 'fuel_consumption')] AS fuel
    FROM (SELECT file_id, site_id, header, unnest(records) AS record FROM {{sensor_file_cells}})
    WHERE list_has_all(header, ['timestamp', 'equipment_id', 'status', 'fuel_consumption'])
)
SELECT * EXCLUDE (fuel),
       CASE WHEN regexp_full_match(fuel, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             AND isfinite(TRY_CAST(fuel AS DOUBLE)) THEN TRY_CAST(fuel AS DOUBLE) END AS fuel_consumption
FROM named
