"""Intervals in which none of a site's reporting machines was active, which daily utilization averages hide."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    explode,
    greatest,
    lag,
    lit,
    sequence,
    when,
    zeroifnull,
)

from pithead.functions.clock import floor_time, hours, hours_between
from pithead.operators.frequent import find_frequent_values
from pithead.operators.joins import salted_join
from pithead.operators.sequences import find_state_runs
from pithead.reports import timelines
from pithead.storage import materialize

STANDSTILL_KEY = ["site_id", "start_time"]


def standstills(
    sensors: DataFrame, fill_hours: int = timelines.FORWARD_FILL_HOURS
) -> DataFrame:
    """Find each site's maximal intervals in which at least one machine has a known status and none is active.

    A status is forward-filled for at most `fill_hours`, and readings with clock skew are ignored. `machine_count` is
    the number of machines with a known status at any point in the interval.
    """
    intervals = materialize(timelines.activity_intervals(sensors, fill_hours), "holds")
    timeline = materialize(_fleet_status_timeline(intervals), "fleet-moments")
    runs = find_state_runs(
        timeline, ["site_id"], col("block"), "start_time", "stands_still"
    ).filter("state")
    standstill_runs = materialize(
        runs.select(*STANDSTILL_KEY, "end_time").join(timeline, STANDSTILL_KEY),
        "standstills",
    )
    return standstill_runs.join(
        _count_late_joining_machines(standstill_runs, intervals), STANDSTILL_KEY, "left"
    ).select(
        *STANDSTILL_KEY,
        "end_time",
        hours_between(col("start_time"), col("end_time")).alias("standstill_hours"),
        (col("known") + zeroifnull("latecomers")).alias("machine_count"),
    )


def _fleet_status_timeline(intervals: DataFrame) -> DataFrame:
    """Compute each site's `known` machine count and `stands_still` flag as of each `start_time`.

    The counts are running sums within a time `block`: a day, or an hour for hot-key sites. An interval is counted
    again at the start of every block it extends into, so blocks are independent. Only the first row of each block
    and the rows that start or end a standstill are kept.
    """
    heavy_hitters = find_frequent_values(
        intervals, "site_id", timelines.HOT_KEY_SHARE
    ).collect()
    is_hot_key = col("site_id").isin(
        [
            row.site_id
            for row in heavy_hitters
            if row.estimate >= timelines.BUSY_READINGS
        ]
    )

    def floor_to_block(time: Column) -> Column:
        return when(is_hot_key, floor_time(time, "hour")).otherwise(
            floor_time(time, "day")
        )

    valid_from = col("held_from")
    valid_until = col("held_until")
    blocks = sequence(
        floor_to_block(valid_from),
        floor_to_block(valid_until),
        when(is_hot_key, hours(1)).otherwise(hours(24)),
    )
    # Emit a start event for each block the interval overlaps; the trailing null marks its end event.
    event_block = explode(array_append(blocks, lit(None).cast("timestamp_ntz"))).alias(
        "entered"
    )
    is_end_event = col("entered").isNull()
    event_columns = {
        "start_time": when(is_end_event, valid_until).otherwise(
            greatest("entered", valid_from)
        ),
        "change": when(is_end_event, -1).otherwise(1),
    }
    block_window = Window.partitionBy("site_id", "block").orderBy("start_time")
    known_count, active_count = (
        F.sum(name).over(block_window) for name in ("known", "active")
    )
    return (
        intervals.select("site_id", "is_active", valid_from, valid_until, event_block)
        .withColumns(event_columns)
        .groupBy(
            "site_id", floor_to_block(col("start_time")).alias("block"), "start_time"
        )
        .agg(
            F.sum("change").alias("known"),
            F.sum(col("change") * col("is_active").cast("int")).alias("active"),
        )
        .select(
            *STANDSTILL_KEY,
            "block",
            known_count.alias("known"),
            ((known_count > 0) & (active_count == 0)).alias("stands_still"),
        )
        .withColumn(
            "goes_on",
            lag("stands_still").over(block_window).eqNullSafe(col("stands_still")),
        )
        .filter(~col("goes_on"))
        .drop("goes_on")
    )


def _count_late_joining_machines(
    standstill_runs: DataFrame, intervals: DataFrame
) -> DataFrame:
    """Count the machines whose status is unknown at the start of a standstill but becomes known during it.

    Only an interval that follows a reporting gap can add a machine, and each machine has at most a few per day.
    """
    valid_from = col("held_from")
    previous_end = col("known_until")
    start = col("start_time")
    post_gap_intervals = intervals.filter(
        ~previous_end.eqNullSafe(valid_from)
    ).withColumn("date", valid_from.cast("date"))
    dates = explode(sequence(start.cast("date"), col("end_time").cast("date")))
    return (
        salted_join(
            standstill_runs.select(*STANDSTILL_KEY, "end_time", dates.alias("date")),
            post_gap_intervals,
            ["site_id", "date"],
        )
        .filter(
            (valid_from > start)
            & (valid_from < col("end_time"))
            & (previous_end.isNull() | (previous_end <= start))
        )
        .groupBy(*STANDSTILL_KEY)
        .agg(count("*").alias("latecomers"))
    )
