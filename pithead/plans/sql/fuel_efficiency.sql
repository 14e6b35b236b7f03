SELECT site_id, date, fuel_efficiency FROM {{fuel_efficiency_pairs}}
