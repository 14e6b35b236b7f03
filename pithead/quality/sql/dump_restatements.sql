SELECT site_id, date, mine_id, shift,
       log_id, s.tons_extracted AS stored_tons, s.quality_grade AS stored_grade,
       file_id, d.tons_extracted AS dumped_tons, d.quality_grade AS dumped_grade
FROM production_logs s
JOIN {{dumped_logs}} d USING (site_id, date, mine_id, shift)
QUALIFY row_number() OVER (
    PARTITION BY site_id, date, mine_id, shift ORDER BY log_id DESC, file_id DESC, tuple_no DESC
) = 1 AND (stored_tons IS DISTINCT FROM dumped_tons OR stored_grade IS DISTINCT FROM dumped_grade)
