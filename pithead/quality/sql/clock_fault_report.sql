SELECT site_id, equipment_id, clock, count(*) AS reading_count, coalesce(sum(fuel_consumption), 0) AS fuel_total,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM {{clocked_readings}}
WHERE clock IS NOT NULL
GROUP BY ALL
