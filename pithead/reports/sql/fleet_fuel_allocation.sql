SELECT site_id, date, mine_id, CAST(m.tons AS DOUBLE) AS tons,
       fuel * coalesce(m.tons / nullif(sum(m.tons) OVER site_day, 0), 1 / count(*) OVER site_day) AS allocated_fuel
FROM (SELECT site_id, date, coalesce(sum(fuel_consumption), 0) AS fuel FROM {{valid_readings}} GROUP BY ALL)
LEFT JOIN {{mine_days}} m USING (site_id, date)
WINDOW site_day AS (PARTITION BY site_id, date)
