SELECT location,
       translate(trim(m.operational_status, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           AS operational_status,
       count(DISTINCT mine_id) AS mine_count, count(*) FILTER (log_id IS NULL) AS silent_mines,
       CAST(coalesce(sum(tons), 0) AS DOUBLE) AS tons, max(date) AS last_log_date
FROM mines m
FULL JOIN {{counted_logs}} USING (mine_id)
GROUP BY 1, 2
