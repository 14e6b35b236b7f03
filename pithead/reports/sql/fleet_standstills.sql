WITH observations AS (
    SELECT site_id, equipment_id, reading_time AS held_from, count(*) FILTER (status = 'active') > 0 AS active
    FROM {{clocked_readings}}
    WHERE clock IS NULL
    GROUP BY ALL
),
holds AS (
    SELECT *, least(lead(held_from, 1, held_from) OVER machine, held_from + INTERVAL 8 HOURS) AS held_until
    FROM observations
    WINDOW machine AS (PARTITION BY site_id, equipment_id ORDER BY held_from)
    QUALIFY held_until > held_from
),
moments AS (
    SELECT DISTINCT site_id, time, sum(change) OVER site > 0 AND sum(change * active::INT) OVER site = 0 AS still
    FROM (SELECT site_id, active, unnest([held_from, held_until]) AS time, unnest([1, -1]) AS change FROM holds)
    WINDOW site AS (PARTITION BY site_id ORDER BY time)
),
turns AS (SELECT * FROM moments QUALIFY still IS DISTINCT FROM lag(still) OVER (PARTITION BY site_id ORDER BY time)),
stretches AS (
    SELECT site_id, time AS start_time, lead(time) OVER (PARTITION BY site_id ORDER BY time) AS end_time
    FROM turns
    QUALIFY still
)
SELECT site_id, start_time, end_time, (epoch_us(end_time) - epoch_us(start_time)) / 3600e6 AS standstill_hours,
       count(DISTINCT equipment_id) AS machine_count
FROM stretches JOIN holds USING (site_id)
WHERE held_from < end_time AND held_until > start_time
GROUP BY ALL
