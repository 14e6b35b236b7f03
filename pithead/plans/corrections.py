"""Validate and apply correction batches to the shift logs.

Each correction is a full-row upsert on `log_id`. Batches are atomic: a single invalid row rejects the entire
batch. Since only the latest valid correction per log matters, all batches are applied in a single step
rather than sequentially.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from pithead.operators.joins import salted_join, hint_shuffle_if_large
from pithead.operators.ranking import latest_per_key
from pithead.schemas import TABLE_SCHEMAS
from pithead.sinks.keyed_table import KeyedTable
from pithead.sinks.problems import write_issues
from pithead.storage import materialize

CHANGE_ORDER = ["batch_id", "change_id"]


def log_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the shift log table, keyed by `log_id`."""
    return KeyedTable(spark, folder, TABLE_SCHEMAS["production_logs"], ["log_id"])


def with_known_mine(df: DataFrame, mines: DataFrame) -> DataFrame:
    """Add a `known_mine` flag indicating whether the row's `mine_id` exists in `mines`."""
    mine_lookup = hint_shuffle_if_large(
        mines.select("mine_id", lit(True).alias("known_mine"))
    )
    return salted_join(df, mine_lookup, ["mine_id"], "left").fillna(
        False, ["known_mine"]
    )


def validate_batches(changes: DataFrame, mines: DataFrame) -> DataFrame:
    """Return `row_count` and `bad_rows` per batch. A row is invalid if it lacks a date, shift or known mine."""
    flagged_changes = with_known_mine(
        changes.select(*CHANGE_ORDER, "date", "shift", "mine_id"), mines
    )
    is_invalid = col("date").isNull() | col("shift").isNull() | ~col("known_mine")
    return flagged_changes.groupBy("batch_id").agg(
        count("*").alias("row_count"), count_if(is_invalid).alias("bad_rows")
    )


def void_batches(changes: DataFrame, mines: DataFrame) -> DataFrame:
    """Return the validation results for batches with at least one invalid row."""
    return validate_batches(changes, mines).filter(col("bad_rows") > 0)


def filter_committed_changes(
    changes: DataFrame, rejected_batches: DataFrame
) -> DataFrame:
    """Filter out changes that belong to `rejected_batches`."""
    return salted_join(
        changes, rejected_batches.select("batch_id"), ["batch_id"], "left_anti"
    )


def get_latest_changes(changes: DataFrame, rejected_batches: DataFrame) -> DataFrame:
    """Return the latest committed change for each `log_id`."""
    return latest_per_key(
        filter_committed_changes(changes, rejected_batches), ["log_id"], CHANGE_ORDER
    )


def store_rejected_batches(
    logs: KeyedTable, changes: DataFrame, mines: DataFrame
) -> DataFrame:
    """Record all rejected batches under `void_batches` in the log table's folder and return them as stored."""
    return write_issues(
        void_batches(changes, mines), f"{logs.folder}/void_batches", "Void batches"
    )


def apply_corrections(
    logs: KeyedTable, changes: DataFrame, mines: DataFrame
) -> DataFrame:
    """Upsert valid batches into the log table in one commit, and record and return the rejected batches."""
    rejected_batches = store_rejected_batches(logs, changes, mines)
    logs.upsert(filter_committed_changes(changes, rejected_batches), CHANGE_ORDER)
    return rejected_batches


def build_batch_report(
    logs: DataFrame, changes: DataFrame, mines: DataFrame
) -> DataFrame:
    """Report each batch's outcome and the number of logs it inserts and replaces.

    A new `log_id` counts as an insert in the first committed batch that contains it; all other committed
    rows count as replacements.
    """
    batches = materialize(validate_batches(changes, mines), "checked-batches")
    is_rejected = col("bad_rows") > 0
    insert_counts = (
        filter_committed_changes(
            changes.select(*CHANGE_ORDER, "log_id"), batches.filter(is_rejected)
        )
        .groupBy("log_id")
        .agg(F.min("batch_id").alias("batch_id"))
        .join(logs, "log_id", "left_anti")
        .groupBy("batch_id")
        .agg(count("*").alias("inserted"))
    )
    return (
        batches.join(insert_counts, "batch_id", "left")
        .fillna(0, ["inserted"])
        .select(
            *batches.columns,
            when(is_rejected, "rolled_back").otherwise("committed").alias("outcome"),
            "inserted",
            when(is_rejected, 0)
            .otherwise(col("row_count") - col("inserted"))
            .alias("replaced"),
        )
    )
