"""Detect gaps in each machine's sensor readings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_from_unix_date,
    desc,
    lead,
    lit,
    struct,
    unix_date,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from pithead.functions.clock import hours, hours_between
from pithead.plans.daily import valid_readings
from pithead.schemas import MACHINE_KEY
from pithead.sinks.keyed_table import DELETED_COLUMN, KeyedTable
from pithead.storage import staging
from pithead.streaming.runner import StreamConfig


class SensorGaps:
    """Gaps longer than `gap_threshold_hours` between a machine's consecutive readings.

    The table stores each machine's sessions of continuous reporting, each with the start of the next session. That
    is enough for a late reading to split, shorten or close a gap, so raw readings are never retained or reread.
    """

    def __init__(self, spark: SparkSession, folder: str, gap_threshold_hours: int = 12):
        schema = (
            "site_id bigint, equipment_id string, "
            "first_time timestamp_ntz, last_time timestamp_ntz, next_time timestamp_ntz, next_date date"
        )
        self._spans = KeyedTable(
            spark,
            folder,
            schema,
            [*MACHINE_KEY, "first_time"],
            layout=["next_date", *MACHINE_KEY],
        )
        self._silent_hours = gap_threshold_hours

    def start(self, sensors: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start detecting gaps in a stream of raw readings."""
        reading_times = valid_readings(sensors).select(*MACHINE_KEY, "reading_time")
        return config.for_each_batch(reading_times, lambda batch, _: self._merge(batch))

    def read(self) -> DataFrame:
        gap_start = col("last_time")
        gap_end = col("next_time")
        return (
            self._spans.read()
            .filter(gap_end.isNotNull())
            .select(
                *MACHINE_KEY,
                gap_start.alias("silent_from"),
                gap_end.alias("silent_until"),
                hours_between(gap_start, gap_end).alias("silent_hours"),
            )
        )

    def _merge(self, reading_times: DataFrame) -> None:
        """Merge incoming and existing sessions, upsert those that changed, and delete those merged into another."""
        # A window as long as the gap threshold cannot contain a gap, so its readings reduce to one session.
        incoming = (
            reading_times.groupBy(
                *MACHINE_KEY, window("reading_time", f"{self._silent_hours} hours")
            )
            .agg(
                F.min("reading_time").alias("first_time"),
                F.max("reading_time").alias("last_time"),
            )
            .drop("window")
        )
        is_start = col("opens")
        existing = col("stored")
        has_changed = when(
            is_start, ~existing.eqNullSafe(struct("last_time", "next_time"))
        ).otherwise(existing.isNotNull())
        with staging(self._spans.spark) as stage:
            incoming = stage(incoming)
            sessions = self._joined_up(
                incoming.unionByName(
                    self._within_reach(incoming), allowMissingColumns=True
                )
            )
            changed = sessions.filter(has_changed).withColumn(
                "next_date", col("next_time").cast("date")
            )
            self._spans.upsert(
                changed.select(
                    *self._spans.schema.names, (~is_start).alias(DELETED_COLUMN)
                )
            )

    def _within_reach(self, incoming: DataFrame) -> DataFrame:
        """Read the sessions `incoming` can affect, starting with the one before each machine's earliest new reading.

        The table is clustered by `next_date`, so the scan skips sessions that closed before any incoming reading.
        Spark would not push a predicate on the `timestamp_ntz` column itself down to Parquet.
        """
        next_date = col("next_date")
        next_time = col("next_time")
        min_epoch_day = incoming.agg(
            unix_date(F.min("first_time").cast("date"))
        ).first()[0]
        earliest_by_machine = incoming.groupBy(*MACHINE_KEY).agg(
            F.min("first_time").alias("earliest")
        )
        return (
            self._spans.read()
            .filter(
                next_date.isNull()
                | (next_date >= date_from_unix_date(lit(min_epoch_day)))
            )
            .join(earliest_by_machine, MACHINE_KEY)
            .filter(next_time.isNull() | (next_time >= col("earliest")))
            .select(
                *MACHINE_KEY,
                "first_time",
                "last_time",
                struct("last_time", "next_time").alias("stored"),
            )
        )

    def _joined_up(self, intervals: DataFrame) -> DataFrame:
        """Sessionize intervals: flag each session's first row with `opens` and set its `last_time` and `next_time`."""
        machine_window = Window.partitionBy(*MACHINE_KEY).orderBy(
            "first_time", desc("stored")
        )
        cumulative_window = machine_window.rowsBetween(Window.unboundedPreceding, 0)
        prev_max_end = F.max("last_time").over(
            machine_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        session_window = Window.partitionBy(*MACHINE_KEY, "stretch")
        return (
            intervals.withColumn(
                "opens",
                prev_max_end.isNull()
                | (col("first_time") > prev_max_end + hours(self._silent_hours)),
            )
            .withColumns(
                {
                    "stretch": count_if("opens").over(cumulative_window),
                    "next_time": lead(when(col("opens"), col("first_time"))).over(
                        machine_window
                    ),
                }
            )
            .withColumns(
                {
                    name: F.max(name).over(session_window)
                    for name in ("last_time", "next_time")
                }
            )
        )
