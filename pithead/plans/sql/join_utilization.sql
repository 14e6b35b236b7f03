SELECT * FROM {{join_quality}} LEFT JOIN {{equipment_utilization}} USING (site_id, date)
