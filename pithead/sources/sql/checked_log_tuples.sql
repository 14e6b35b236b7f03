-- Every log tuple of the dumps, typed, and whether it is sound.
WITH fields AS (
    SELECT *, regexp_extract(
        tuple,
        '^\(\s*''(\d{4}-\d\d-\d\d)''\s*,\s*([+-]?\d+)\s*,\s*''((?:[^'']|'''')*)''\s*,'
        || '\s*(NULL|[+-]?\d*(?:\.\d{0,2}0*)?)\s*,\s*(NULL|[+-]?\d*(?:\.\d?0*)?)\s*\)$',
        ['date', 'mine_id', 'shift', 'tons', 'grade']
    ) AS f
    FROM {{dump_tuples}}
    WHERE table_name = 'production_logs'
),
typed AS (
    SELECT file_id, tuple_no, site_id, file_name, f,
           TRY_CAST(f.date AS DATE) AS date,
           TRY_CAST(f.mine_id AS BIGINT) AS mine_id,
           replace(f.shift, '''''', '''') AS shift,
           TRY_CAST(f.tons AS DECIMAL(10, 2)) AS tons_extracted,
           TRY_CAST(f.grade AS DECIMAL(3, 1)) AS quality_grade
    FROM fields
)
SELECT * EXCLUDE (f),
       date IS NOT NULL AND mine_id IS NOT NULL
           AND (f.tons = 'NULL' OR tons_extracted IS NOT NULL)
           AND (f.grade = 'NULL' OR quality_grade IS NOT NULL) AS sound
FROM typed
