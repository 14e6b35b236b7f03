WITH steps AS (
    SELECT *, log_id NOT IN (SELECT log_id FROM production_logs)
                  AND row_number() OVER (PARTITION BY void, log_id ORDER BY batch_id, change_id) = 1 AS is_new
    FROM {{checked_changes}}
)
SELECT batch_id, count(*) AS row_count, count(*) FILTER (bad) AS bad_rows,
       CASE WHEN void THEN 'rolled_back' ELSE 'committed' END AS outcome,
       count(*) FILTER (NOT void AND is_new) AS inserted, count(*) FILTER (NOT void AND NOT is_new) AS replaced
FROM steps
GROUP BY batch_id, void
