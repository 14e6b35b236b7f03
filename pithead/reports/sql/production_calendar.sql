WITH calendar AS (
    SELECT site_id, mine_id, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
    FROM production_logs
    GROUP BY site_id, mine_id
),
days AS (
    SELECT site_id, mine_id, date, tons IS NOT NULL AS logged, coalesce(tons, 0) AS total
    FROM calendar LEFT JOIN {{mine_days}} USING (site_id, mine_id, date)
)
SELECT site_id, mine_id, date, logged, CAST(total AS DOUBLE) AS tons,
       CAST(date - max(date) FILTER (logged) OVER (PARTITION BY site_id, mine_id ORDER BY date) AS INTEGER)
           AS days_since_log,
       CAST(sum(total) OVER (PARTITION BY site_id, mine_id, date_trunc('month', date) ORDER BY date) AS DOUBLE)
           AS month_to_date_tons,
       avg(total) OVER (PARTITION BY site_id, mine_id ORDER BY date ROWS 6 PRECEDING) AS mean_tons_7d
FROM days
