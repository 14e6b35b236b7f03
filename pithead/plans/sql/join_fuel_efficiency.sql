SELECT * FROM {{join_utilization}} LEFT JOIN {{fuel_efficiency}} USING (site_id, date)
