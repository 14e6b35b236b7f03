"""Order-dependent operators for keys whose history is too large for a single task.

Each operator splits a key's rows into blocks and processes the blocks in parallel. Only the few rows at block
boundaries are then shuffled into one window partition per key to combine results across adjacent blocks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lag,
    last,
    lead,
    row_number,
    when,
)


def with_lagged_values(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[str],
    value: Column,
    num_lags: int,
) -> DataFrame:
    """Add `preceding`, a null-padded array of `value` from the key's previous `num_lags` rows, most recent first.

    Rows are ordered by `block` and then `order_by`. This ordering must have no ties.
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    merge_window = Window.partitionBy(*keys, "_lane").orderBy("_block", *order_by)
    block_lags, boundary_lags = (
        array(
            *[lag("_value", offset).over(window) for offset in range(1, num_lags + 1)]
        )
        for window in (block_window, merge_window)
    )
    flagged = df.withColumns({"_block": block, "_value": value}).withColumns(
        {
            "_opens": row_number().over(block_window) <= num_lags,
            "_closes": lead("_block", num_lags).over(block_window).isNull(),
            "preceding": block_lags,
        }
    )
    return (
        flagged.withColumn("_lane", _lane(col("_opens") | col("_closes")))
        .withColumn(
            "preceding", when(col("_opens"), boundary_lags).otherwise(col("preceding"))
        )
        .select(*df.columns, "preceding")
    )


def find_state_runs(
    df: DataFrame, keys: Sequence[str], block: Column, time_col: str, state_col: str
) -> DataFrame:
    """Find each key's maximal runs of consecutive observations with the same state (gaps and islands).

    Each run has a `state`, `start_time` and count of `observations`. `end_time` and `next_state` describe
    the start of the next run, and are null for the key's last run. Within a key, times must be unique,
    states must be non-null and `block` must be non-decreasing over time.
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy("start_time")
    numbered = df.select(
        *keys,
        block.alias("_block"),
        col(time_col).alias("start_time"),
        col(state_col).alias("state"),
    ).withColumns(
        {
            "_position": row_number().over(block_window),
            "_size": count("*").over(
                block_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
            "_changed": ~lag("state").over(block_window).eqNullSafe(col("state")),
        }
    )
    next_position = coalesce(lead("_position").over(block_window), col("_size") + 1)
    segments = numbered.filter("_changed").withColumns(
        {
            "end_time": lead("start_time").over(block_window),
            "next_state": lead("state").over(block_window),
            "observations": next_position - col("_position"),
        }
    )

    merge_window = Window.partitionBy(*keys, "_lane").orderBy("start_time")
    cumulative_window = merge_window.rowsBetween(Window.unboundedPreceding, 0)
    open_run_state = when(col("end_time").isNull(), col("state"))
    is_boundary = (col("_position") == 1) | col("end_time").isNull()
    linked_segments = segments.withColumn("_lane", _lane(is_boundary)).withColumns(
        {
            "_starts_run": ~lag(open_run_state)
            .over(merge_window)
            .eqNullSafe(col("state")),
            "end_time": coalesce("end_time", lead("start_time").over(merge_window)),
            "next_state": coalesce("next_state", lead("state").over(merge_window)),
            "_seen": F.sum("observations").over(cumulative_window),
        }
    )

    def fill_from_run_start(value: Column) -> Column:
        return last(when(col("_starts_run"), value), ignorenulls=True).over(
            cumulative_window
        )

    # Keep only the last segment of each run. Grouping the segments would hold all of a task's runs in memory.
    return linked_segments.select(
        *keys,
        "state",
        fill_from_run_start(col("start_time")).alias("start_time"),
        "end_time",
        "next_state",
        (col("_seen") - fill_from_run_start(col("_seen") - col("observations"))).alias(
            "observations"
        ),
    ).filter(~col("next_state").eqNullSafe(col("state")))


def _lane(is_boundary: Column) -> Column:
    """Return a window partition key: null for boundary rows, which groups them together, and the block otherwise."""
    return when(~is_boundary, col("_block"))
