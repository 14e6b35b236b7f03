WITH days AS (
    SELECT site_id, date, sum(tons) AS tons, unnest([0, 1, 2, 3]) AS lag_days
    FROM {{counted_logs}}
    GROUP BY site_id, date
)
SELECT d.site_id, lag_days, count(precipitation_sum) AS pair_count,
       CASE WHEN pair_count >= 3 AND count(DISTINCT precipitation_sum) > 1
             AND count(DISTINCT tons) FILTER (precipitation_sum IS NOT NULL) > 1
            THEN corr(tons, precipitation_sum) END AS correlation
FROM days d
LEFT JOIN {{known_weather}} w ON w.site_id = d.site_id AND w.date = d.date - lag_days
GROUP BY d.site_id, lag_days
