WITH months AS (
    SELECT CAST(date_trunc('month', date) AS DATE) AS month_start, site_id, equipment_id,
           round(sum(fuel_consumption) FILTER (status = 'idle'), 2) AS idle_fuel,
           round(sum(fuel_consumption), 2) AS total_fuel
    FROM {{valid_readings}}
    GROUP BY ALL
)
SELECT month_start,
       CAST(row_number() OVER (PARTITION BY month_start ORDER BY idle_fuel DESC, site_id, equipment_id) AS INTEGER)
           AS place,
       site_id, equipment_id, idle_fuel, total_fuel
FROM months
WHERE idle_fuel > 0
QUALIFY place <= 20
