"""Parse the INSERT statements in SQL dumps into typed rows.

Dumps are parsed with regexes and never executed. Strings are single-quoted, with embedded quotes escaped by doubling;
`--` starts a comment; a final statement without a semicolon is ignored. One invalid tuple rejects the whole file.
All patterns use possessive quantifiers, so matching takes linear time and constant stack space for any input length.
"""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_remove,
    array_repeat,
    array_size,
    coalesce,
    col,
    every,
    forall,
    length,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    struct,
    substr,
    transform,
    when,
)

from pithead.functions.parsing import is_full_match, parse_date
from pithead.operators.frames import with_column_evaluated_once
from pithead.sources.deliveries import (
    FILE_KEY,
    SourceFiles,
    accepted_rows,
    rejection,
    strip_byte_order_mark,
)
from pithead.sources.dump_splitting import split_at_statements
from pithead.storage import materialize

_QUOTED = r"(?:'[^']*+')++"
_STRING_OR_COMMENT = r"('[^']*+'?)|--[^\n]*+"
_STATEMENT = r"\G\s*+((?:[^';]++|'[^']*+')*+);"
_LITERAL = rf"{_QUOTED}|[^\s(),;]++"


@dataclass(frozen=True)
class LiteralType:
    """A SQL literal type: the regex that a tuple field must match and its conversion to a typed value."""

    pattern: str
    convert: Callable[[Column], Column]
    required: bool = True


@dataclass(frozen=True)
class DumpTable:
    """Schema of a dumped table. Values map to `columns` by position; the INSERT's column list is ignored."""

    name: str
    columns: Mapping[str, LiteralType]


def _unquote(literal: Column) -> Column:
    return replace(substr(literal, lit(2), length(literal) - 2), lit("''"), lit("'"))


def optional_decimal(precision: int, scale: int) -> LiteralType:
    """Return a literal type that accepts NULL or a plain number that fits `decimal(precision, scale)` losslessly."""
    number_pattern = (
        rf"[+-]?(?=\.?\d)0*+\d{{0,{precision - scale}}}+(?:\.\d{{0,{scale}}}+0*+)?+"
    )
    return LiteralType(
        f"NULL|{number_pattern}",
        lambda text: text.try_cast(f"decimal({precision},{scale})"),
        False,
    )


TEXT = LiteralType(_QUOTED, _unquote)
DATE = LiteralType(_QUOTED, lambda text: parse_date(_unquote(text)))
INTEGER = LiteralType(r"[+-]?\d++", lambda text: text.try_cast("bigint"))

PRODUCTION_LOGS = DumpTable(
    "production_logs",
    {
        "date": DATE,
        "mine_id": INTEGER,
        "shift": TEXT,
        "tons_extracted": optional_decimal(10, 2),
        "quality_grade": optional_decimal(3, 1),
    },
)
MINES = DumpTable(
    "mines",
    {
        "mine_id": INTEGER,
        "mine_code": TEXT,
        "mine_name": TEXT,
        "location": TEXT,
        "operational_status": TEXT,
    },
)


def read_dumps(
    source_files: SourceFiles, table: DumpTable = PRODUCTION_LOGS
) -> DataFrame:
    """Read and parse dump files of any size. The output matches that of `parse_dumps`."""
    parsed_df = parse_dumps(source_files.small_files(), table)
    if source_files.has_large_files():
        return parsed_df.unionByName(_parse_large_dumps(source_files, table))
    return parsed_df


def parse_dumps(files_df: DataFrame, table: DumpTable = PRODUCTION_LOGS) -> DataFrame:
    """Return one row per tuple inserted into `table`, numbered by `tuple_no`, and one per rejected file."""
    return _explode_tuples(with_tuples(files_df, table), tuples_before=lit(0))


def parse_accepted_dump_rows(
    files_df: DataFrame, table: DumpTable = PRODUCTION_LOGS
) -> DataFrame:
    """Parse the dumps and return only the rows from accepted files."""
    return accepted_rows(parse_dumps(files_df, table))


def with_tuples(files_df: DataFrame, table: DumpTable = PRODUCTION_LOGS) -> DataFrame:
    """Add `tuples`, the array of rows that `content` inserts into `table`, or null if any row is invalid."""
    num_columns = len(table.columns)
    tuple_pattern = ",".join(
        rf"\s*+(?:{literal.pattern})\s*+" for literal in table.columns.values()
    )
    values = col("_values")
    literals = col("_literals")
    typed_tuples = col("_typed")

    def build_typed_tuple(_: Column, index: Column) -> Column:
        return struct(
            *[
                literal.convert(literals[index * num_columns + offset]).alias(name)
                for offset, (name, literal) in enumerate(table.columns.items())
            ]
        )

    def has_required_fields(row: Column) -> Column:
        not_null_checks = [
            row[name].isNotNull()
            for name, literal in table.columns.items()
            if literal.required
        ]
        return ~array_contains(array(lit(True), *not_null_checks), False)

    is_well_formed = is_full_match(
        values, rf"(?:\s*+\({tuple_pattern}\)\s*+(?:[,;](?=\s*+\()|\z))*+"
    )
    column_exprs = {
        "_values": _extract_insert_values(col("content"), table.name),
        "_literals": when(is_well_formed, regexp_extract_all(values, lit(_LITERAL), 0)),
        "_typed": transform(
            array_repeat(lit(0), (array_size(literals) / num_columns).cast("int")),
            build_typed_tuple,
        ),
        "tuples": when(forall(typed_tuples, has_required_fields), typed_tuples),
    }
    parsed_df = files_df
    for name, expr in column_exprs.items():
        parsed_df = with_column_evaluated_once(parsed_df, name, expr)
    return parsed_df.select(*files_df.columns, "tuples")


def _extract_insert_values(content: Column, table_name: str) -> Column:
    """Extract the VALUES lists of the table's terminated INSERT statements, joined by semicolons."""
    sql_text = regexp_replace(
        strip_byte_order_mark(coalesce(content, lit(""))), _STRING_OR_COMMENT, "$1"
    )
    insert_pattern = rf"(?s)\AINSERT INTO {re.escape(table_name)}\s*+\([^()]*+\)\s*+VALUES\b\s*+(.*+)"
    statements = regexp_extract_all(sql_text, lit(_STATEMENT), 1)
    values = transform(
        statements, lambda statement: regexp_extract(statement, insert_pattern, 1)
    )
    return array_join(array_remove(values, ""), ";")


def _explode_tuples(files_df: DataFrame, tuples_before: Column) -> DataFrame:
    rejection_col = rejection(col("tuples").isNull(), lit("bad tuple"))
    exploded_df = files_df.select(
        *FILE_KEY,
        rejection_col,
        tuples_before.alias("_before"),
        posexplode_outer("tuples"),
    )
    tuple_no = (col("_before").cast("bigint") + col("pos") + 1).alias("tuple_no")
    return exploded_df.filter(
        col("pos").isNotNull() | col("rejection").isNotNull()
    ).select(*FILE_KEY, tuple_no, "col.*", "rejection")


def _parse_large_dumps(source_files: SourceFiles, table: DumpTable) -> DataFrame:
    """Parse large dumps in chunks, then derive each file's validity and tuple numbers from the per-chunk counts."""
    raw_chunks_df = source_files.identified(
        split_at_statements(source_files.large_file_lines())
    )
    chunks_df = materialize(
        with_tuples(raw_chunks_df, table).drop("content"), "dump-pieces"
    )
    file_window = Window.partitionBy(*FILE_KEY).orderBy("piece_no")
    counts_df = chunks_df.select(
        *FILE_KEY, "piece_no", array_size("tuples").alias("count")
    ).withColumns(
        {
            "is_first": row_number().over(file_window) == 1,
            "before": F.sum("count").over(file_window) - col("count"),
            "is_sound": every(col("count").isNotNull()).over(
                Window.partitionBy(*FILE_KEY)
            ),
        }
    )
    validated_df = (
        chunks_df.join(counts_df, [*FILE_KEY, "piece_no"])
        .filter(col("is_sound") | col("is_first"))
        .withColumn("tuples", when(col("is_sound"), col("tuples")))
    )
    return _explode_tuples(validated_df, tuples_before=col("before"))
