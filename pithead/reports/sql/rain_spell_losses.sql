WITH days AS (
    SELECT *
    FROM {{known_weather}}
    LEFT JOIN (SELECT site_id, date, sum(tons) AS total FROM {{counted_logs}} GROUP BY ALL) USING (site_id, date)
),
dry AS (SELECT site_id, avg(total) AS usual FROM days WHERE precipitation_sum <= 0 GROUP BY ALL),
rainy AS (
    SELECT *, date - 1 IS DISTINCT FROM lag(date) OVER (PARTITION BY site_id ORDER BY date) AS begins
    FROM days
    WHERE precipitation_sum > 0
)
SELECT site_id, start_date, max(date) AS end_date, sum(precipitation_sum) AS rainfall_mm, count(total) AS logged_days,
       CAST(sum(total) AS DOUBLE) AS tons, sum(usual - total) AS lost_tons
FROM (SELECT *, max(date) FILTER (begins) OVER (PARTITION BY site_id ORDER BY date) AS start_date FROM rainy)
LEFT JOIN dry USING (site_id)
GROUP BY site_id, start_date
