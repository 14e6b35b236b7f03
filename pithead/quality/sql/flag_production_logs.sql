WITH entered AS (
    SELECT *, row_number() OVER (PARTITION BY site_id, date, mine_id, shift ORDER BY log_id) AS entry_no,
           mine_id IN (SELECT mine_id FROM mines) AS known_mine
    FROM production_logs
),
checked AS (
    SELECT log_id, unnest([
        CASE WHEN tons_extracted < 0 THEN 'negative_tons' END,
        CASE WHEN tons_extracted IS NULL THEN 'missing_tons' END,
        CASE WHEN quality_grade IS NULL THEN 'missing_grade' END,
        CASE WHEN quality_grade NOT BETWEEN 3 AND 6 THEN 'grade_out_of_range' END,
        CASE WHEN shift NOT IN ('Day', 'Night') THEN 'unknown_shift' END,
        CASE WHEN NOT known_mine THEN 'unknown_mine' END,
        CASE WHEN entry_no > 1 THEN 'repeated_shift' END
    ]) AS problem, site_id, date, mine_id
    FROM entered
)
SELECT * FROM checked WHERE problem IS NOT NULL
