SELECT site_id, date, mine_id, shift, tons_extracted, quality_grade, origin
FROM (
    SELECT *, 'history' AS origin FROM production_logs
    UNION ALL BY NAME
    SELECT *, 'dump' AS origin FROM {{dumped_logs}}
)
QUALIFY row_number() OVER (
    PARTITION BY site_id, date, mine_id, shift ORDER BY file_id DESC NULLS LAST, tuple_no DESC, log_id DESC
) = 1
