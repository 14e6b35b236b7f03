WITH logs AS (
    SELECT site_id, date, count(*) AS logs, count(DISTINCT mine_id) AS mines FROM production_logs GROUP BY ALL
),
readings AS (
    SELECT site_id, date, count(*) AS readings, count(DISTINCT equipment_id) AS machines
    FROM {{valid_readings}}
    GROUP BY ALL
),
skies AS (
    SELECT site_id, date,
           CASE WHEN precipitation_sum IS NULL THEN 'unknown' WHEN precipitation_sum > 0 THEN 'rain' ELSE 'dry' END
               AS sky
    FROM {{known_weather}}
)
SELECT site_id, date, coalesce(l.logs, 0) AS log_count, coalesce(l.mines, 0) AS mine_count,
       coalesce(r.readings, 0) AS reading_count, coalesce(r.machines, 0) AS machine_count,
       coalesce(sky, 'absent') AS weather
FROM logs l
FULL JOIN readings r USING (site_id, date)
FULL JOIN skies USING (site_id, date)
