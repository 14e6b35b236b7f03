-- The text of every tuple in the finished INSERT statements of the dumps, with the table it goes into.
WITH code AS (
    SELECT *, regexp_replace(ltrim(content, chr(65279)), '(''[^'']*(?:''|$))|--[^\n]*', '\1', 'g') AS code
    FROM dump_files
),
pieces AS (
    SELECT *, regexp_extract_all(code, '(?:[^'';]|''[^'']*(?:''|$))*;?') AS pieces FROM code
),
statements AS (
    SELECT file_id, site_id, file_name, unnest(pieces) AS statement, generate_subscripts(pieces, 1) AS statement_no
    FROM pieces
),
inserts AS (
    SELECT *, regexp_extract(
        statement, '^\s*INSERT INTO (\w+)\s*\([^()]*\)\s*VALUES((?:[^'']|''[^'']*'')*);$', ['name', 'body']
    ) AS parts
    FROM statements
),
tuples AS (
    SELECT *, regexp_extract_all(parts.body, '\((?:[^''()]|''[^'']*'')*\)|[^\s,]') AS tuples FROM inserts
)
SELECT file_id, site_id, file_name, table_name, tuple,
       row_number() OVER (PARTITION BY file_id, table_name ORDER BY statement_no, place) AS tuple_no
FROM (
    SELECT file_id, site_id, file_name, parts.name AS table_name, statement_no,
           unnest(tuples) AS tuple, generate_subscripts(tuples, 1) AS place
    FROM tuples
)
