WITH grades AS (
    SELECT site_id, quality_grade, sum(tons) AS tons FROM {{counted_logs}} WHERE quality_grade IS NOT NULL GROUP BY ALL
)
SELECT site_id, g.quality_grade, CAST(g.tons AS DOUBLE) AS tons,
       CAST(sum(o.tons) FILTER (o.quality_grade >= g.quality_grade) AS DOUBLE) AS tons_at_or_above,
       100 * tons_at_or_above / nullif(sum(o.tons), 0) AS share_pct,
       sum(o.tons * o.quality_grade) FILTER (o.quality_grade >= g.quality_grade) / nullif(tons_at_or_above, 0)
           AS blend_grade
FROM grades g
JOIN grades o USING (site_id)
GROUP BY site_id, g.quality_grade, g.tons
