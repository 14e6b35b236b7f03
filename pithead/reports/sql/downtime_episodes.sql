WITH observations AS (
    SELECT site_id, equipment_id, reading_time, count(*) FILTER (status = 'maintenance') > 0 AS down
    FROM {{valid_readings}}
    GROUP BY ALL
),
ordered AS (
    SELECT *, lead(reading_time) OVER machine AS next_time, sum(CAST(NOT down AS INTEGER)) OVER machine AS episode
    FROM observations
    WINDOW machine AS (PARTITION BY site_id, equipment_id ORDER BY reading_time ROWS UNBOUNDED PRECEDING)
)
SELECT site_id, equipment_id, min(reading_time) AS start_time, arg_max_null(next_time, reading_time) AS end_time,
       count(*) AS observations, (epoch_us(end_time) - epoch_us(start_time)) / 3600e6 AS down_hours
FROM ordered
WHERE down
GROUP BY site_id, equipment_id, episode
