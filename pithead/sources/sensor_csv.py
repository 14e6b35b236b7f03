"""Parse sensor readings from CSV files with varying headers.

Spark's CSV reader applies one schema to all files by position. This parser resolves columns by name for each file,
so it tolerates reordered or extra columns and records with too few or too many fields. Multiline records are not
supported.
"""

import functools
import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_remove,
    array_repeat,
    array_size,
    col,
    concat,
    count,
    explode_outer,
    get,
    isnull,
    left,
    length,
    lit,
    min_by,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from pithead.functions.parsing import parse_number
from pithead.operators.frames import with_column_evaluated_once
from pithead.operators.joins import salted_join
from pithead.sources.deliveries import (
    FILE_KEY,
    LARGE_FILE_BYTES,
    SourceFiles,
    accepted_rows,
    rejection,
    strip_byte_order_mark,
)
from pithead.storage import materialize

REQUIRED_COLUMNS = ["timestamp", "equipment_id", "status", "fuel_consumption"]

# Field values that are parsed as null.
NULL_TOKENS = ["", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None"]

_QUOTED_PART = r'"((?:[^"]++|"")*+)"?'
_FIELD_AFTER_COMMA = rf",((?:{_QUOTED_PART})?+[^,]*+)"


def read_sensor_files(source_files: SourceFiles) -> DataFrame:
    """Read and parse sensor files of any size. The output matches that of `parse_sensor_files`."""
    parsed_df = _select_parsed_rows(
        _with_required_columns(_explode_data_lines(source_files.small_files()))
    )
    if source_files.has_large_files():
        return parsed_df.unionByName(
            _select_parsed_rows(_read_large_file_records(source_files))
        )
    return parsed_df


def parse_sensor_files(files: DataFrame) -> DataFrame:
    """Return one row per record and one rejection per file missing a required column. `timestamp` stays a string."""
    return _select_parsed_rows(extract_file_records(files))


def sensor_rows(files: DataFrame) -> DataFrame:
    """Return the records from files that have all required columns."""
    return accepted_rows(parse_sensor_files(files))


def extract_file_records(files: DataFrame) -> DataFrame:
    """Extract the required columns from each data `line`. A file yielding no records gets one row with a null line."""
    return _with_required_columns(repartition_lines(files, _explode_data_lines))


def repartition_lines(
    files: DataFrame, explode_lines: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `explode_lines` to `files`, rebalancing the lines of large files across tasks before parsing."""
    is_large = zeroifnull(octet_length("content")) > LARGE_FILE_BYTES
    small_df, large_df = (
        explode_lines(files.filter(condition)).drop("lines")
        for condition in (~is_large, is_large)
    )
    return small_df.union(large_df.hint("rebalance"))


def with_header(files: DataFrame) -> DataFrame:
    """Split each file's `content` into its `header` column names and the remaining non-empty `lines`.

    The header of an empty file is null. `missing_columns` lists any required columns that the header lacks.
    """
    text = concat(strip_byte_order_mark(col("content")), lit("\n"))
    lines = array_remove(split(replace(text, lit("\r\n"), lit("\n")), "\n"), "")
    split_df = with_column_evaluated_once(files, "lines", lines).drop("content")
    return _with_header_layout(split_df, get("lines", 0)).withColumn(
        "lines", F.slice("lines", 2, array_size("lines"))
    )


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. Lines without quotes skip the regex extraction."""
    quoted_fields = regexp_extract_all(
        concat(lit(","), line), lit(_FIELD_AFTER_COMMA), 1
    )
    return when(line.contains('"'), quoted_fields).otherwise(split(line, ","))


def parse_field(field: Column) -> Column:
    """Unquote a field, returning null if its value is in `NULL_TOKENS`."""
    text = _unquote(field)
    return when(~text.isin(NULL_TOKENS), text)


def _unquote(field: Column) -> Column:
    unquoted = replace(
        regexp_replace(field, rf"\A{_QUOTED_PART}", "$1"), lit('""'), lit('"')
    )
    return when(field.startswith('"'), unquoted).otherwise(field)


def _explode_data_lines(files: DataFrame) -> DataFrame:
    return with_header(files).withColumn(
        "line", explode_outer(when(isnull("missing_columns"), col("lines")))
    )


def _with_header_layout(files: DataFrame, header_line: Column) -> DataFrame:
    missing_columns = array_join(
        array_except(lit(sorted(REQUIRED_COLUMNS)), "header"), ","
    )
    column_exprs = {
        "header": transform(split_fields(header_line), _unquote),
        "missing_columns": nullif(missing_columns, lit("")),
        "positions": array(
            *[
                array_position("header", name).cast("int") - 1
                for name in REQUIRED_COLUMNS
            ]
        ),
    }
    for name, expr in column_exprs.items():
        files = with_column_evaluated_once(files, name, expr)
    return files


def _with_required_columns(records_df: DataFrame) -> DataFrame:
    column_exprs = {
        name: parse_field(get("fields", col("positions")[index]))
        for index, name in enumerate(REQUIRED_COLUMNS)
    }
    return (
        with_column_evaluated_once(records_df, "fields", split_fields(col("line")))
        .withColumns(column_exprs)
        .withColumn("fuel_consumption", parse_number(col("fuel_consumption")))
    )


def _select_parsed_rows(records_df: DataFrame) -> DataFrame:
    missing = col("missing_columns")
    return records_df.filter(col("line").isNotNull() | missing.isNotNull()).select(
        *FILE_KEY,
        *REQUIRED_COLUMNS,
        rejection(missing.isNotNull(), concat(lit("header lacks "), missing)),
    )


def _read_large_file_records(source_files: SourceFiles) -> DataFrame:
    """Like `extract_file_records`, for files read in splits: one pass finds the headers and a second applies them.

    Line numbers are not stable across passes, so the second pass filters out the header by its text. Later lines
    identical to the header are still records; the first pass counts them so that they can be restored.
    """
    line = col("line")
    has_valid_header = col("missing_columns").isNull()
    line_without_cr = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    lines_df = (
        source_files.large_file_lines()
        .withColumn("line", line_without_cr)
        .filter(line != "")
    )
    headers_df = materialize(
        _with_header_layout(
            source_files.identified(_find_header_lines(lines_df)), col("header_line")
        ),
        "headers",
    )
    joined_df = salted_join(
        lines_df.drop("line_no"), headers_df.filter(has_valid_header), ["file_path"]
    ).drop("split")
    repeated_headers = explode_outer(
        when(
            has_valid_header,
            array_repeat("header_line", (col("copies") - 1).cast("int")),
        )
    )
    records_df = joined_df.filter(line != col("header_line")).unionByName(
        headers_df.withColumn("line", repeated_headers)
    )
    return _with_required_columns(records_df)


def _find_header_lines(lines_df: DataFrame) -> DataFrame:
    """Return each file's `header_line` and its occurrence count, `copies`.

    Lines that contain no required column name are equally invalid as headers, so they are grouped as empty strings.
    """
    has_required_name = functools.reduce(
        operator.or_, [col("line").contains(name) for name in REQUIRED_COLUMNS]
    )
    return (
        lines_df.groupBy(
            "file_path",
            when(has_required_name, col("line")).otherwise("").alias("header_line"),
            "split",
        )
        .agg(F.min("line_no").alias("line_no"), count("*").alias("copies"))
        .groupBy("file_path", "header_line")
        .agg(
            F.min(struct("split", "line_no")).alias("place"),
            F.sum("copies").alias("copies"),
        )
        .groupBy("file_path")
        .agg(*[min_by(name, "place").alias(name) for name in ("header_line", "copies")])
    )
