-- Each sensor file's header and its later records, as lists of unquoted fields.
WITH split AS (
    SELECT file_id, site_id, list_transform(
        list_filter(regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n|\r$'), lambda l: l <> ''),
        lambda l: list_transform(
            regexp_extract_all(',' || l, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1),
            lambda f: CASE WHEN f LIKE '"%' THEN replace(regexp_replace(f, '^"((?:[^"]|"")*)"?', '\1'), '""', '"')
                           ELSE f END
        )
    ) AS lines
    FROM sensor_files
)
SELECT file_id, site_id, lines[1] AS header, list_transform(
    lines[2:],
    lambda l: list_transform(
        l, lambda f: CASE WHEN f NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None') THEN f END
    )
) AS records
FROM split
