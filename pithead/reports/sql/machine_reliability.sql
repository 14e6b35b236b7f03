WITH observations AS (
    SELECT site_id, equipment_id, reading_time, count(*) FILTER (status = 'maintenance') > 0 AS down
    FROM {{clocked_readings}}
    WHERE clock IS NULL
    GROUP BY ALL
),
holds AS (
    SELECT *, down AND NOT lag(down, 1, false) OVER machine AS is_stop,
           least(coalesce(epoch_us(lead(reading_time) OVER machine) - epoch_us(reading_time), 0) / 3600e6, 8) AS length
    FROM observations
    WINDOW machine AS (PARTITION BY site_id, equipment_id ORDER BY reading_time)
),
totals AS (
    SELECT site_id, equipment_id, count(*) FILTER (is_stop) AS stops, count(clock) AS set_aside_readings,
           sum(length * (NOT down)::INT) AS up_hours, sum(length * down::INT) AS down_hours
    FROM (FROM holds UNION ALL BY NAME SELECT site_id, equipment_id, clock FROM {{clocked_readings}})
    GROUP BY ALL
)
SELECT site_id, equipment_id, stops, up_hours / nullif(stops, 0) AS mean_hours_between_stops,
       down_hours / nullif(stops, 0) AS mean_hours_to_repair,
       100 * up_hours / nullif(up_hours + down_hours, 0) AS availability_pct, set_aside_readings
FROM totals
