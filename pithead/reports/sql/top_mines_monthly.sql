WITH months AS (SELECT month_start, site_id, mine_id, sum(tons) AS total FROM {{counted_logs}} GROUP BY ALL)
SELECT month_start,
       CAST(row_number() OVER (PARTITION BY month_start ORDER BY total DESC, months.site_id, mine_id) AS INTEGER)
           AS place,
       months.site_id, mine_id, mine_name, CAST(total AS DOUBLE) AS tons,
       100 * total / nullif(sum(total) OVER (PARTITION BY month_start), 0) AS share_pct
FROM months
LEFT JOIN mines USING (mine_id)
QUALIFY place <= 10
