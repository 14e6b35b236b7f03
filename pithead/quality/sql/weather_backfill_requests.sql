WITH calendar AS (
    SELECT site_id, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
    FROM production_logs
    GROUP BY site_id
),
days AS (
    SELECT *, count(precipitation_sum) OVER (PARTITION BY site_id ORDER BY date) AS known_so_far
    FROM calendar
    LEFT JOIN {{known_weather}} USING (site_id, date)
    LEFT JOIN (SELECT DISTINCT site_id, date, true AS logged FROM production_logs) USING (site_id, date)
)
SELECT site_id, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INTEGER) AS day_count,
       CAST(count(logged) AS INTEGER) AS logged_days
FROM days
WHERE precipitation_sum IS NULL
GROUP BY site_id, known_so_far
