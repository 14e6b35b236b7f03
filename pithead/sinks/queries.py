"""Queries that run the sinks on a directory of input tables. Each writes to scratch space and returns its output."""

from pyspark.sql import DataFrame, SparkSession

from pithead.sinks.layouts import read_in_stored_order, write_sorted
from pithead.sinks.warehouse import (
    LOG_TABLE,
    SORT_COLUMNS,
    append_rows,
    create_scratch_database,
    set_up_warehouse,
)
from pithead.sources.tables import read_table
from pithead.storage import create_scratch_folder


def warehouse_setup_and_load(spark: SparkSession, folder: str) -> DataFrame:
    """Set up a warehouse, load the shift logs, and rerun the setup to simulate a redeployment."""
    database = create_scratch_database(spark)
    set_up_warehouse(spark, database)
    append_rows(read_table(spark, folder, "production_logs"), f"{database}.{LOG_TABLE}")
    set_up_warehouse(spark, database)
    return spark.table(f"{database}.{LOG_TABLE}")


def sink_sorted_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Write the shift logs globally sorted by date and mine, and read them back with their row numbers."""
    output_path = f"{create_scratch_folder(spark, 'sorted-logs')}/logs"
    sort_columns = [*SORT_COLUMNS, "log_id"]
    write_sorted(
        read_table(spark, folder, "production_logs"), output_path, sort_columns
    )
    return read_in_stored_order(spark, output_path, sort_columns)
