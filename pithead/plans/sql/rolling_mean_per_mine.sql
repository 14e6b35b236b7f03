SELECT *, avg(total_production_daily) OVER recent AS baseline_tons
FROM {{total_production_daily}}
WINDOW recent AS (PARTITION BY site_id, mine_id ORDER BY date ROWS 2 PRECEDING)
