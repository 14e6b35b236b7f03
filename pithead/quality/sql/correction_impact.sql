WITH versions AS (
    SELECT *, 'old' AS version FROM production_logs
    UNION ALL
    SELECT *, 'new' FROM {{upsert_production_logs}}
),
totals AS (
    SELECT site_id, date, mine_id,
           coalesce(sum(tons_extracted) FILTER (version = 'old'), 0) AS removed,
           coalesce(sum(tons_extracted) FILTER (version = 'new'), 0) AS added
    FROM versions
    WHERE tons_extracted > 0 AND log_id IN (SELECT log_id FROM {{checked_changes}} WHERE NOT void)
    GROUP BY ALL
)
SELECT site_id, date, mine_id, CAST(removed AS DOUBLE) AS removed_tons, CAST(added AS DOUBLE) AS added_tons,
       CAST(added - removed AS DOUBLE) AS change_tons
FROM totals
WHERE added <> removed
