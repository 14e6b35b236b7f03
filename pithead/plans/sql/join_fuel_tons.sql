SELECT * EXCLUDE (fuel_efficiency) FROM {{fuel_efficiency_pairs}}
