WITH RECURSIVE days AS (
    SELECT site_id, mine_id, date, CAST(tons AS DOUBLE) AS tons,
           row_number() OVER (PARTITION BY site_id, mine_id ORDER BY date) AS step
    FROM {{mine_days}}
),
series AS (
    SELECT *, CAST(NULL AS DOUBLE) AS expected_tons, tons AS smoothed, CAST(0 AS DOUBLE) AS trend
    FROM days
    WHERE step = 1
    UNION ALL
    SELECT d.*, p.smoothed + p.trend AS expected, 0.3 * d.tons + 0.7 * expected AS level,
           0.1 * (level - p.smoothed) + 0.9 * p.trend
    FROM series p
    JOIN days d ON d.site_id = p.site_id AND d.mine_id = p.mine_id AND d.step = p.step + 1
)
SELECT * EXCLUDE (step) FROM series
