WITH fields AS (
    SELECT *, regexp_extract(
        tuple, '^\(\s*([+-]?\d+)\s*' || repeat(',\s*''((?:[^'']|'''')*)''\s*', 4) || '\)$',
        ['mine_id', 'code', 'name', 'location', 'status']
    ) AS f
    FROM {{dump_tuples}}
    WHERE table_name = 'mines'
),
dumped AS (
    SELECT TRY_CAST(f.mine_id AS BIGINT) AS mine_id, site_id, replace(f.code, '''''', '''') AS mine_code,
           replace(f.name, '''''', '''') AS mine_name, replace(f.location, '''''', '''') AS location,
           replace(f.status, '''''', '''') AS operational_status, file_id, tuple_no
    FROM fields
    QUALIFY bool_and(mine_id IS NOT NULL) OVER (PARTITION BY file_id)
)
SELECT * EXCLUDE (tuple_no)
FROM (SELECT * FROM mines UNION ALL BY NAME SELECT * FROM dumped)
QUALIFY row_number() OVER (PARTITION BY mine_id ORDER BY file_id DESC NULLS LAST, tuple_no DESC) = 1
