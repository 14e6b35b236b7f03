SELECT site_id, date, equipment_id, mine_id, fuel_total, CAST(tons AS DOUBLE) AS tons_total,
       fuel_total / nullif(tons, 0) AS fuel_efficiency
FROM {{machine_daily_usage}}
JOIN {{mine_days}} USING (site_id, date)
