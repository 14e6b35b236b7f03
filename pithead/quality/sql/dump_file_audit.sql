WITH verdicts AS (SELECT file_id, bool_and(sound) AS sound FROM {{checked_log_tuples}} GROUP BY ALL),
logs AS (
    SELECT file_id, count(*) AS log_rows, count(*) FILTER (tons_extracted < 0) AS negative_rows,
           min(date) AS first_date, max(date) AS last_date
    FROM {{dumped_logs}}
    GROUP BY ALL
)
SELECT file_id, site_id,
       CASE WHEN sound THEN 'accepted' WHEN NOT sound THEN 'rejected' ELSE 'no_logs' END AS outcome,
       coalesce(log_rows, 0) AS log_rows, coalesce(negative_rows, 0) AS negative_rows, first_date, last_date,
       CASE WHEN content IS NOT NULL THEN nullif(min(file_id) OVER (PARTITION BY site_id, content), file_id) END
           AS duplicate_of
FROM dump_files
LEFT JOIN verdicts USING (file_id)
LEFT JOIN logs USING (file_id)
