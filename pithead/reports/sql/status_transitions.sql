WITH observations AS (
    SELECT site_id, equipment_id, reading_time,
           CASE WHEN bool_or(status = 'maintenance') THEN 'maintenance'
                WHEN bool_or(status = 'active') THEN 'active' ELSE 'idle' END AS state
    FROM {{valid_readings}}
    WHERE status IN ('active', 'idle', 'maintenance')
    GROUP BY site_id, equipment_id, reading_time
),
starts AS (
    SELECT * FROM observations
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY site_id, equipment_id ORDER BY reading_time)
),
stays AS (
    SELECT site_id, state AS from_status, lead(state) OVER machine AS to_status,
           (epoch_us(lead(reading_time) OVER machine) - epoch_us(reading_time)) / 3600e6 AS length
    FROM starts
    WINDOW machine AS (PARTITION BY site_id, equipment_id ORDER BY reading_time)
)
SELECT site_id, from_status, to_status, count(*) AS transitions, median(length) AS median_stay_hours,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY site_id, from_status) AS share_pct
FROM stays
WHERE to_status IS NOT NULL
GROUP BY site_id, from_status, to_status
