WITH named AS (SELECT *, unnest(list_distinct(header)) AS column_name FROM {{sensor_file_cells}}),
file_columns AS (
    SELECT column_name, len(records) AS record_count, list_filter(
        list_transform(records, lambda r: r[list_position(header, column_name)]), lambda v: v IS NOT NULL
    ) AS known
    FROM named
)
SELECT column_name,
       CASE
           WHEN len(known) = 0 THEN 'empty'
           WHEN list_bool_and([regexp_full_match(v, ' *[+-]?\d+ *') FOR v IN known]) THEN 'integer'
           WHEN list_bool_and([regexp_full_match(v, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') FOR v IN known])
               THEN 'number'
           ELSE 'text'
       END AS inferred_type,
       count(*) AS files, CAST(sum(len(known)) AS BIGINT) AS value_count,
       CAST(sum(record_count - len(known)) AS BIGINT) AS null_count
FROM file_columns
GROUP BY ALL
