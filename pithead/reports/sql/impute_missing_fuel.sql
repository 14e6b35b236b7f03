WITH estimated AS (
    SELECT *, coalesce(
        fuel_consumption,
        avg(fuel_consumption) OVER (PARTITION BY site_id, equipment_id, status),
        avg(fuel_consumption) OVER (PARTITION BY site_id, equipment_id),
        0
    ) AS fuel
    FROM {{valid_readings}}
)
SELECT site_id, equipment_id, date, count(*) - count(fuel_consumption) AS missing_count,
       coalesce(sum(fuel_consumption), 0) AS known_fuel, sum(fuel) AS estimated_fuel
FROM estimated
GROUP BY site_id, equipment_id, date
HAVING missing_count > 0
