WITH weeks AS (
    SELECT site_id, mine_id, CAST(date_trunc('week', date) AS DATE) AS week_start,
           CAST(count(DISTINCT date) AS INTEGER) AS logged_days, CAST(sum(tons) AS DOUBLE) AS tons
    FROM {{counted_logs}}
    GROUP BY ALL
)
SELECT w.*, p.tons AS previous_tons, 100 * (w.tons - p.tons) / nullif(p.tons, 0) AS change_pct
FROM weeks w
LEFT JOIN weeks p ON p.site_id = w.site_id AND p.mine_id = w.mine_id AND p.week_start = w.week_start - 7
