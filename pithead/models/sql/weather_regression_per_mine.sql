WITH moments AS (
    SELECT site_id, mine_id, count(*) AS n, avg(y) AS mean_y, avg(p) AS mean_p, avg(t) AS mean_t,
           stddev_pop(y) AS sd_y, stddev_pop(p) AS sd_p, stddev_pop(t) AS sd_t, corr(p, t) AS r_pt,
           CASE WHEN min(y) < max(y) THEN corr(p, y) ELSE 0 END AS r_py,
           CASE WHEN min(y) < max(y) THEN corr(t, y) ELSE 0 END AS r_ty,
           min(y) < max(y) AS tons_vary, min(p) < max(p) AND min(t) < max(t) AS weather_varies
    FROM (
        SELECT site_id, mine_id, CAST(tons AS DOUBLE) AS y, precipitation_sum AS p, temperature_2m_mean AS t
        FROM {{mine_days}} JOIN {{known_weather}} USING (site_id, date)
    )
    WHERE p IS NOT NULL AND t IS NOT NULL
    GROUP BY site_id, mine_id
),
fits AS (
    SELECT site_id, mine_id,
           (r_py - r_ty * r_pt) / (1 - r_pt * r_pt) AS beta_p, (r_ty - r_py * r_pt) / (1 - r_pt * r_pt) AS beta_t,
           beta_p * sd_y / sd_p AS tons_per_mm, beta_t * sd_y / sd_t AS tons_per_degree,
           mean_y - tons_per_mm * mean_p - tons_per_degree * mean_t AS intercept,
           CASE WHEN tons_vary THEN beta_p * r_py + beta_t * r_ty END AS r_squared
    FROM moments
    WHERE n >= 10 AND weather_varies AND abs(r_pt) <= 0.999
)
SELECT site_id, mine_id, coalesce(n, 0) AS day_count, intercept, tons_per_mm, tons_per_degree, r_squared
FROM (SELECT DISTINCT site_id, mine_id FROM production_logs)
LEFT JOIN moments USING (site_id, mine_id)
LEFT JOIN fits USING (site_id, mine_id)
