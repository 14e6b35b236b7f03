SELECT site_id, date, m.mine_id, e.equipment_id, fuel_efficiency, CAST(tons AS DOUBLE) AS total_production_daily,
       avg(tons) OVER recent AS baseline_tons
FROM {{mine_days}} m
LEFT JOIN {{machine_daily_usage}} e USING (site_id, date)
LEFT JOIN {{fuel_efficiency_pairs}} r USING (site_id, date)
WINDOW recent AS (
    PARTITION BY site_id ORDER BY date, m.mine_id, e.equipment_id, r.equipment_id, r.mine_id ROWS 2 PRECEDING
)
