WITH days AS (SELECT site_id, mine_id, date, CAST(tons AS DECIMAL(24, 4)) AS total FROM {{mine_days}}),
centred AS (SELECT *, median(total) OVER (PARTITION BY site_id, mine_id) AS middle FROM days),
spread AS (SELECT *, median(abs(total - middle)) OVER (PARTITION BY site_id, mine_id) AS deviation FROM centred)
SELECT site_id, mine_id, date, CAST(total AS DOUBLE) AS tons, CAST(middle AS DOUBLE) AS median_tons,
       CAST(deviation AS DOUBLE) AS mad_tons, CASE WHEN total > middle THEN 'high' ELSE 'low' END AS direction
FROM spread
WHERE deviation > 0 AND abs(total - middle) > 5 * deviation
