SELECT site_id, equipment_id, hour_start, reading_time AS observed_at, status
FROM (
    SELECT *, date_trunc('hour', reading_time) + to_hours(unnest(range(9))) AS hour_start
    FROM {{valid_readings}}
    WHERE status IS NOT NULL
)
WHERE hour_start >= reading_time AND hour_start < reading_time + INTERVAL 8 HOURS
QUALIFY row_number() OVER (PARTITION BY site_id, equipment_id, hour_start ORDER BY reading_time DESC, status) = 1
