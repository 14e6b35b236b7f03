WITH observations AS (
    SELECT site_id, equipment_id, reading_time, date, count(*) FILTER (status = 'active') > 0 AS active
    FROM {{valid_readings}}
    GROUP BY ALL
),
holds AS (
    SELECT *, lead(reading_time) OVER (PARTITION BY site_id, equipment_id ORDER BY reading_time) AS next_time
    FROM observations
    QUALIFY next_time IS NOT NULL
),
parts AS (
    SELECT site_id, equipment_id, day AS date, active,
           epoch_us(least(next_time, reading_time + INTERVAL 8 HOURS, CAST(day + 1 AS TIMESTAMP)))
               - epoch_us(greatest(reading_time, CAST(day AS TIMESTAMP))) AS micros
    FROM (SELECT *, unnest([date, date + 1]) AS day FROM holds)
)
SELECT site_id, equipment_id, date, sum(micros) / 1e6 AS covered_seconds,
       coalesce(sum(micros) FILTER (active), 0) / 1e6 AS active_seconds,
       100 * active_seconds / covered_seconds AS utilization
FROM parts
WHERE micros > 0
GROUP BY site_id, equipment_id, date
