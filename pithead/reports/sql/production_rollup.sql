SELECT CASE grouping(month_start, site_id, mine_id) WHEN 0 THEN 'mine' WHEN 1 THEN 'site' WHEN 3 THEN 'month'
            ELSE 'all' END AS grain,
       month_start, site_id, mine_id, count(*) AS log_count, CAST(sum(tons) AS DOUBLE) AS tons,
       avg(quality_grade) AS average_grade,
       sum(quality_grade * tons) / nullif(sum(tons) FILTER (quality_grade IS NOT NULL), 0) AS weighted_grade
FROM {{counted_logs}}
GROUP BY ROLLUP (month_start, site_id, mine_id)
HAVING count(*) > 0
