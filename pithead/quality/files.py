"""Pre-ingestion checks for input files and weather API responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode_outer,
    get,
    greatest,
    inline,
    lit,
    nullif,
    sha2,
    size,
    struct,
    transform,
    when,
)

from pithead.functions.parsing import is_integer, is_number, parse_date, parse_timestamp
from pithead.operators.frames import with_column_evaluated_once
from pithead.operators.joins import salted_join
from pithead.sources.sensor_csv import (
    parse_field,
    extract_file_records,
    split_fields,
    repartition_lines,
    with_header,
)
from pithead.sources.sql_dump import with_tuples
from pithead.sources.weather_json import request_error, with_entries
from pithead.storage import materialize

# Ordered from narrowest to widest; a column's inferred type is the widest type among its values.
COLUMN_TYPES = ["empty", "integer", "number", "text"]


def audit_dumps(files: DataFrame, quarantine_folder: str) -> DataFrame:
    """Report each dump's outcome, log counts, date range and the earlier same-site file it duplicates, if any.

    Rejected files are appended in full to `quarantine_folder`. Duplicates are detected by SHA-256, so only digests
    are shuffled to compare files.
    """
    tuples = col("tuples")
    outcome = (
        when(tuples.isNull(), "rejected")
        .when(size(tuples) == 0, "no_logs")
        .otherwise("accepted")
    )
    summaries = with_tuples(files.withColumn("digest", sha2("content", 256))).select(
        "file_id",
        "site_id",
        outcome.alias("outcome"),
        _array_size_or_zero(tuples).alias("log_rows"),
        _array_size_or_zero(
            F.filter(tuples, lambda log: log["tons_extracted"] < 0)
        ).alias("negative_rows"),
        array_min(tuples["date"]).alias("first_date"),
        array_max(tuples["date"]).alias("last_date"),
        "digest",
        when(tuples.isNull(), struct(*files.columns)).alias("rejected_file"),
    )
    materialized = materialize(summaries, "dump-summaries")
    materialized.filter(col("outcome") == "rejected").select(
        "rejected_file.*"
    ).write.parquet(quarantine_folder, "append")

    summaries = materialized.drop("rejected_file")
    duplicate_groups = (
        summaries.groupBy("site_id", "digest")
        .agg(F.min("file_id").alias("original"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    return salted_join(
        summaries, duplicate_groups, ["site_id", "digest"], "left"
    ).select(
        *summaries.drop("digest").columns,
        nullif("original", "file_id").alias("duplicate_of")
    )


def audit_sensor_files(files: DataFrame) -> DataFrame:
    """Report each sensor file's outcome and count its records without a valid timestamp, equipment ID or fuel value."""
    outcome = (
        when(col("header").isNull(), "empty")
        .when(col("missing_columns").isNotNull(), "bad_header")
        .otherwise("accepted")
    )
    is_record = col("line").isNotNull()
    return (
        extract_file_records(files)
        .groupBy("file_id", "site_id", outcome.alias("outcome"), "missing_columns")
        .agg(
            count_if(is_record).alias("record_count"),
            count_if(is_record & parse_timestamp(col("timestamp")).isNull()).alias(
                "bad_timestamps"
            ),
            count_if(is_record & col("equipment_id").isNull()).alias("missing_ids"),
            count_if(is_record & col("fuel_consumption").isNull()).alias(
                "missing_fuel"
            ),
        )
    )


def infer_sensor_column_types(files: DataFrame) -> DataFrame:
    """Profile schema drift by counting files, values and nulls per column name and inferred type."""
    columns = transform(
        array_distinct("header"),
        lambda name: struct(
            name.alias("column_name"),
            array_position("header", name).cast("int").alias("place"),
        ),
    )

    def explode_lines(df: DataFrame) -> DataFrame:
        return with_column_evaluated_once(
            with_header(df), "columns", columns
        ).withColumn("line", explode_outer("lines"))

    records = repartition_lines(files, explode_lines)
    cells = with_column_evaluated_once(
        records, "fields", split_fields(col("line"))
    ).select("*", inline("columns"))
    value = col("value")
    type_index = (
        when(value.isNull(), 0)
        .when(~is_number(value), 3)
        .when(is_integer(value), 1)
        .otherwise(2)
    )
    return (
        with_column_evaluated_once(
            cells, "value", parse_field(get("fields", col("place") - 1))
        )
        .groupBy("file_id", "column_name")
        .agg(
            F.max(type_index).alias("width"),
            count(value).alias("values"),
            count("line").alias("records"),
        )
        .groupBy("column_name", lit(COLUMN_TYPES)[col("width")].alias("inferred_type"))
        .agg(
            count("*").alias("files"),
            F.sum("values").alias("value_count"),
            F.sum(col("records") - col("values")).alias("null_count"),
        )
    )


def audit_weather_responses(responses: DataFrame) -> DataFrame:
    """Report each response's validation outcome and how many of the requested days have rainfall data."""
    error = request_error(col("http_status"))
    rainfall_entries = F.filter(
        "entries", lambda entry: entry["precipitation_sum"].isNotNull()
    )
    dates = transform(rainfall_entries, lambda entry: parse_date(entry["time"]))
    covered_dates = array_distinct(
        F.filter(dates, lambda date: date.between(col("start_date"), col("end_date")))
    )
    return with_entries(
        responses.withColumn("body", when(error.isNull(), col("body")))
    ).select(
        "response_id",
        "site_id",
        coalesce(error, "outcome").alias("outcome"),
        greatest(datediff("end_date", "start_date") + 1, lit(0)).alias("days_asked"),
        _array_size_or_zero(covered_dates).cast("int").alias("days_known"),
    )


def _array_size_or_zero(array: Column) -> Column:
    return coalesce(array_size(array), lit(0)).cast("bigint")
