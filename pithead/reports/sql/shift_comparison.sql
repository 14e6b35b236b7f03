SELECT site_id, mine_id, month_start,
       CAST(coalesce(sum(tons) FILTER (kind = 'day'), 0) AS DOUBLE) AS day_tons,
       CAST(coalesce(sum(tons) FILTER (kind = 'night'), 0) AS DOUBLE) AS night_tons,
       CAST(coalesce(sum(tons) FILTER (kind NOT IN ('day', 'night')), 0) AS DOUBLE) AS other_tons,
       avg(quality_grade) FILTER (kind = 'day') AS day_grade,
       avg(quality_grade) FILTER (kind = 'night') AS night_grade,
       avg(tons) FILTER (kind = 'night') / nullif(avg(tons) FILTER (kind = 'day'), 0) AS night_to_day
FROM (SELECT *, translate(trim(shift, ' '), 'DAYNIGHT', 'daynight') AS kind FROM {{counted_logs}})
GROUP BY ALL
