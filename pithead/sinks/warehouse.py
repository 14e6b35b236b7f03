"""Warehouse tables in the Spark catalog. Table names may be qualified, as in `mining.production_logs`."""

import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pithead.operators.frames import conform_to_schema, with_calendar_date
from pithead.schemas import DAILY_METRICS_SCHEMA, METRICS_KEY
from pithead.sinks.published_table import PublishedTable
from pithead.storage import SharedPath, create_scratch_folder

LOG_TABLE = "production_logs"
METRICS_TABLE = "daily_production_metrics"

# Schemas of the predefined warehouse tables, and the sort order used when writing rows.
WAREHOUSE_TABLES = {
    LOG_TABLE: (
        "log_id bigint, site_id bigint, date date, mine_id bigint, shift string, "
        "tons_extracted double, quality_grade float"
    ),
    METRICS_TABLE: (
        "site_id bigint, date date, mine_id bigint, total_production_daily double, "
        "average_quality_grade float, equipment_utilization float, fuel_efficiency float, rainfall_mm float"
    ),
}
SORT_COLUMNS = ["date", "mine_id"]


def set_up_warehouse(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create the database and its log and metrics tables if they do not exist. Idempotent."""
    create_database(spark, database, location)
    create_table(spark, f"{database}.{LOG_TABLE}", WAREHOUSE_TABLES[LOG_TABLE])
    get_daily_metrics_table(spark, f"{database}.{METRICS_TABLE}").publish()


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create the database if it does not exist, at `location` or the catalog's default location."""
    location_sql = "" if location is None else _location_clause(location)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) {location_sql}",
        {"name": database},
    )


def create_scratch_database(spark: SparkSession) -> str:
    """Create a uniquely named database in scratch space for a test run, and return its name."""
    database = f"scratch_{uuid.uuid4().hex}"
    create_database(spark, database, create_scratch_folder(spark, "warehouse"))
    return database


def create_table(spark: SparkSession, table: str, schema: str) -> None:
    """Create a Parquet table under its database's location if it does not exist.

    Without a metastore, the catalog does not persist tables across sessions. In that case, files written for
    this table by an earlier session are registered again with their existing schema.
    """
    location = get_table_location(spark, table)
    SharedPath(spark, location).create_folder()
    columns = (
        "" if SharedPath(spark, f"{location}/_SUCCESS").exists() else f"({schema})"
    )
    statement = f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) {columns} USING parquet {_location_clause(location)}"
    spark.sql(statement, {"name": table})


def append_rows(
    df: DataFrame,
    table: str,
    sort_columns: Sequence[str] = SORT_COLUMNS,
    in_ranges: bool = False,
) -> None:
    """Append `df` range-partitioned by `sort_columns`, creating the table from its schema if needed.

    A `date` column is stored as a date regardless of its input type. Extra or missing columns raise a ValueError.
    Rows are not deduplicated, so reloading them creates duplicates. Set `in_ranges` if `df` is already
    range-partitioned, to skip the shuffle and only sort within partitions.
    """
    spark = df.sparkSession
    df = with_calendar_date(df)
    create_table(spark, table, df.schema.toNullable().toDDL())
    typed_df = conform_to_schema(df, spark.table(table).schema)
    # The row hash breaks ties between equal keys, so a hot key can be split across multiple files.
    partitioned_df = (
        typed_df
        if in_ranges
        else typed_df.repartitionByRange(*sort_columns, F.hash(*typed_df.columns))
    )
    partitioned_df.sortWithinPartitions(*sort_columns).write.insertInto(table)


def get_keyed_table(
    spark: SparkSession, table: str, schema: str, keys: Sequence[str]
) -> PublishedTable:
    """Return the keyed table stored under its database's location. Its view uses the predefined schema, if any."""
    if (
        spark.catalog.tableExists(table)
        and spark.catalog.getTable(table).tableType != "VIEW"
    ):
        raise ValueError(f"{table} is a plain catalog table, which cannot take upserts")
    view_schema = WAREHOUSE_TABLES.get(table.rpartition(".")[2].lower(), schema)
    return PublishedTable(
        spark,
        f"{get_table_location(spark, table)}.keyed",
        schema,
        keys,
        table,
        view_schema,
    )


def get_daily_metrics_table(spark: SparkSession, table: str) -> PublishedTable:
    """Return the metrics table named `table`, which the daily job maintains."""
    return get_keyed_table(spark, table, DAILY_METRICS_SCHEMA, METRICS_KEY)


def get_table_location(spark: SparkSession, table: str) -> str:
    """Return the table's storage location, whether or not the table exists."""
    database, _, name = table.rpartition(".")
    location = spark.catalog.getDatabase(
        database or spark.catalog.currentDatabase()
    ).locationUri
    return f"{unquote(location)}/{name.lower()}"


def _location_clause(location: str) -> str:
    escaped = location.replace("\\", "\\\\").replace("'", "\\'")
    return f"LOCATION '{escaped}'"
