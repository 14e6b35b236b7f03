WITH logged AS (SELECT site_id, date, month_start, sum(tons) AS total FROM {{counted_logs}} GROUP BY ALL),
reported AS (
    SELECT site_id, date, count(*) AS readings, count(*) FILTER (status = 'active') AS active,
           coalesce(sum(fuel_consumption), 0) AS fuel
    FROM {{valid_readings}}
    GROUP BY ALL
)
SELECT site_id, month_start, CAST(count(*) AS INTEGER) AS logged_days, CAST(count(readings) AS INTEGER) AS matched_days,
       CAST(sum(total) AS DOUBLE) AS tons, sum(fuel) / nullif(sum(total) FILTER (readings > 0), 0) AS fuel_per_ton,
       100 * sum(active) / sum(readings) AS utilization, coalesce(sum(precipitation_sum), 0) AS rainfall_mm
FROM logged
LEFT JOIN reported USING (site_id, date)
LEFT JOIN {{known_weather}} USING (site_id, date)
GROUP BY ALL
