SELECT site_id, mine_id, count(*) FILTER (precipitation_sum > 0) AS rainy_days,
       count(*) FILTER (precipitation_sum <= 0) AS dry_days,
       count(*) FILTER (precipitation_sum IS NULL) AS unknown_days,
       avg(tons) FILTER (precipitation_sum > 0) AS rainy_mean_tons,
       avg(tons) FILTER (precipitation_sum <= 0) AS dry_mean_tons,
       rainy_mean_tons / nullif(dry_mean_tons, 0) AS rainy_to_dry
FROM {{mine_days}}
LEFT JOIN {{known_weather}} USING (site_id, date)
GROUP BY site_id, mine_id
