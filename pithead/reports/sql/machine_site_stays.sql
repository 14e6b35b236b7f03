WITH days AS (
    SELECT equipment_id, date, last(site_id ORDER BY reading_time, site_id) AS site_id
    FROM {{clocked_readings}}
    WHERE clock IS NULL
    GROUP BY equipment_id, date
),
arrivals AS (
    SELECT *, site_id IS DISTINCT FROM lag(site_id) OVER (PARTITION BY equipment_id ORDER BY date) AS arrives FROM days
),
faults AS (SELECT equipment_id, count(clock) AS set_aside_readings FROM {{clocked_readings}} GROUP BY ALL)
SELECT equipment_id, stay_no, site_id, min(date) AS first_date, max(date) AS last_date, count(*) AS reported_days,
       set_aside_readings
FROM (SELECT *, count(*) FILTER (arrives) OVER (PARTITION BY equipment_id ORDER BY date) AS stay_no FROM arrivals)
JOIN faults USING (equipment_id)
GROUP BY ALL
