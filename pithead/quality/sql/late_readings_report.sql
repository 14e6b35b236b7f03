SELECT site_id, date, count(*) AS reading_count, count(*) FILTER (delay >= 2) AS late_count,
       coalesce(sum(fuel_consumption) FILTER (delay >= 2), 0) AS late_fuel,
       CAST(max(delay) AS INTEGER) AS max_delay_days, max(received_at) AS complete_at
FROM (SELECT *, CAST(received_at AS DATE) - date AS delay FROM {{valid_readings}})
GROUP BY site_id, date
HAVING late_count > 0
