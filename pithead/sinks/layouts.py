"""Parquet layouts that minimize the data scanned by date range queries."""

from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from pithead.session import get_shuffle_partitions

ROWS_PER_FILE = 20_000_000


def write_sorted(
    df: DataFrame, folder: str, sort_columns: Sequence[str], files: int | None = None
) -> None:
    """Write sorted Parquet files with non-overlapping ranges of `sort_columns`.

    Writes at least `files` files (default: one per shuffle partition), and more if needed to respect `ROWS_PER_FILE`.
    End `sort_columns` with a unique column so that a hot key can be split across range partitions.
    """
    partitioned_df = df.repartitionByRange(
        files or get_shuffle_partitions(df.sparkSession), *sort_columns
    )
    partitioned_df.sortWithinPartitions(*sort_columns).write.option(
        "maxRecordsPerFile", ROWS_PER_FILE
    ).parquet(folder)


def read_in_stored_order(
    spark: SparkSession, folder: str, sort_columns: Sequence[str]
) -> DataFrame:
    """Read the output of `write_sorted` and add `row_no`, each row's 1-based position across the sorted files.

    The position is the row's index in its file plus the row counts of all preceding files, which avoids a global sort.
    One count per file is collected to the driver, which is smaller than the file listing Spark already holds.
    """
    stored_df = spark.read.parquet(folder)
    df = stored_df.select(
        "*",
        col("_metadata.file_name").alias("_file"),
        col("_metadata.row_index").alias("_index"),
    )
    first_key = F.min(when(col("_index") == 0, struct(*sort_columns)))
    file_stats_df = df.groupBy("_file").agg(
        first_key.alias("first_key"), count("*").alias("size")
    )
    row_counts = (
        file_stats_df.orderBy("first_key", "_file").select("_file", "size").toArrow()
    )
    offsets_df = spark.createDataFrame(
        row_counts.append_column("_end", pc.cumulative_sum(row_counts["size"]))
    )
    row_no = col("_end") - offsets_df["size"] + col("_index") + 1
    return df.join(offsets_df, "_file").select(
        *stored_df.columns, row_no.alias("row_no")
    )


def append_partitioned(
    df: DataFrame, folder: str, partition_columns: Sequence[str]
) -> None:
    """Append rows partitioned by `partition_columns`. Skewed partitions are split across multiple tasks."""
    df.hint("rebalance", *partition_columns).write.partitionBy(*partition_columns).mode(
        "append"
    ).parquet(folder)
