"""Live views of the fleet, built from a stream of raw sensor readings or from incoming sensor files."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when, window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pithead.functions.measures import ACTIVE, has_status, percent, total_fuel
from pithead.operators.joins import filter_by_keys
from pithead.plans.daily import normalize_readings, valid_readings
from pithead.schemas import MACHINE_DAY_KEY
from pithead.sinks.keyed_table import KeyedTable
from pithead.sources.deliveries import (
    REJECTED_FILE_SCHEMA,
    accepted_rows,
    rejected_files,
)
from pithead.sources.sensor_csv import read_sensor_files
from pithead.storage import staging
from pithead.streaming.runner import StreamConfig, get_batch_files, stream_file_paths


class FleetStatus:
    """Each machine's latest site, status and reading time, and when it was last active."""

    # Columns of a machine's latest reading, in the sort order used to select it.
    CURRENT = "last_seen timestamp_ntz, received_at timestamp_ntz, site_id bigint, status string"

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"equipment_id string, {self.CURRENT}, last_active timestamp_ntz"
        self._table = KeyedTable(spark, folder, schema, ["equipment_id"])

    def start(self, sensors: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start the streaming query. The latest reading is determined by event time, not arrival order."""
        event_time = col("reading_time")
        time_columns = {
            "last_seen": event_time,
            "last_active": when(has_status(ACTIVE), event_time),
        }
        latest_status = self._latest(valid_readings(sensors).withColumns(time_columns))
        return config.for_each_batch(
            latest_status, lambda updates, _: self._merge(updates)
        )

    def read(self) -> DataFrame:
        return self._table.read().select(
            "equipment_id", "site_id", "last_seen", "status", "last_active"
        )

    def _merge(self, updates: DataFrame) -> None:
        """Upsert the latest status. Streaming state covers only one period, so an existing row may be newer."""
        with staging(self._table.spark) as stage:
            updates = stage(updates)
            existing = self._table.read().join(updates, "equipment_id", "left_semi")
            self._table.upsert(self._latest(updates.unionByName(existing)))

    def _latest(self, df: DataFrame) -> DataFrame:
        latest_reading = F.max(struct(*StructType.fromDDL(self.CURRENT).names)).alias(
            "current"
        )
        latest = df.groupBy("equipment_id").agg(
            latest_reading, F.max("last_active").alias("last_active")
        )
        return latest.select("equipment_id", "current.*", "last_active")


class UsageTotals(KeyedTable):
    """Reading counts and fuel totals per key, updated exactly once per micro-batch of a single stream.

    The table holds the aggregation state, which avoids duplicating it in a state store.
    """

    SUMS = ("reading_count", "active_count", "fuel_total")

    def __init__(self, spark: SparkSession, folder: str, key_schema: str):
        schema = f"{key_schema}, reading_count bigint, active_count bigint, fuel_total double"
        super().__init__(spark, folder, schema, StructType.fromDDL(key_schema).names)

    @classmethod
    def of(cls, readings: DataFrame, *keys: Column | str) -> DataFrame:
        """Aggregate typed readings into counts and fuel totals by `keys`."""
        aggregates = count("*"), count_if(has_status(ACTIVE)), total_fuel()
        return readings.groupBy(*keys).agg(
            *[expr.alias(name) for name, expr in zip(cls.SUMS, aggregates)]
        )

    def lacks(self, batch_id: int, config: StreamConfig) -> bool:
        """Return whether the micro-batch is still uncommitted. Call this before `add`, which is not idempotent."""
        last_batch_id = self.version().progress.get(config.period, -1)
        if batch_id not in (last_batch_id, last_batch_id + 1):
            raise RuntimeError(
                f"{config.checkpoint} is not the checkpoint that {self.folder} was fed by"
            )
        return batch_id > last_batch_id

    def add(self, batch_totals: DataFrame, batch_id: int, config: StreamConfig) -> None:
        """Add materialized `batch_totals` to the running totals and record the batch ID in the same commit."""
        combined = batch_totals.unionByName(
            filter_by_keys(self.read(), batch_totals, self.keys)
        )
        totals = combined.groupBy(*self.keys).agg(
            *[F.sum(name).alias(name) for name in self.SUMS]
        )
        self.upsert(totals, progress={config.period: batch_id})


class SlidingWindowFuelUsage:
    """Each site's fuel and utilization over sliding windows of wall-clock time."""

    def __init__(self, spark: SparkSession, folder: str):
        self._totals = UsageTotals(
            spark, folder, "date date, site_id bigint, window_start timestamp_ntz"
        )

    def start(
        self,
        sensors: DataFrame,
        config: StreamConfig,
        window_hours: int = 24,
        slide_hours: int = 6,
    ) -> StreamingQuery:
        """Start the streaming query. Late readings update the stored windows that contain them.

        Readings are pre-aggregated into tumbling panes aligned to window boundaries; only the panes are
        replicated across windows.
        """
        pane = window("reading_time", f"{math.gcd(window_hours, slide_hours)} hours")[
            "start"
        ].alias("pane")
        window_start = window("pane", f"{window_hours} hours", f"{slide_hours} hours")[
            "start"
        ]

        def handle_batch(batch: DataFrame, batch_id: int) -> None:
            if self._totals.lacks(batch_id, config):
                with staging(self._totals.spark) as stage:
                    panes = stage(
                        UsageTotals.of(valid_readings(batch), "site_id", pane)
                    )
                    windows = panes.withColumn("window_start", window_start).drop(
                        "pane"
                    )
                    windows_with_date = windows.withColumn(
                        "date", col("window_start").cast("date")
                    )
                    self._totals.add(windows_with_date, batch_id, config)

        return config.for_each_batch(sensors.drop("received_at"), handle_batch)

    def read(self) -> DataFrame:
        return self._totals.read().select(
            "site_id",
            "window_start",
            "reading_count",
            _utilization_percent().alias("utilization"),
            "fuel_total",
        )


class SensorFileIngest:
    """Each machine's daily utilization and fuel, computed from sensor files in a landing folder.

    Files with an invalid header are recorded in `quarantine` but are not moved.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._totals = UsageTotals(
            spark, f"{folder}/totals", "date date, site_id bigint, equipment_id string"
        )
        self.quarantine = KeyedTable(
            spark, f"{folder}/quarantine", REJECTED_FILE_SCHEMA, ["file_id"]
        )

    def start(
        self, landing_folder: str, config: StreamConfig, site_id: int | None = None
    ) -> StreamingQuery:
        """Start ingesting sensor files from `landing_folder`."""

        def handle_batch(batch: DataFrame, batch_id: int) -> None:
            if self._totals.lacks(batch_id, config):
                self._add(
                    read_sensor_files(get_batch_files(batch, site_id)), batch_id, config
                )

        return config.for_each_batch(
            stream_file_paths(self._totals.spark, landing_folder), handle_batch
        )

    def read(self) -> DataFrame:
        return self._totals.read().select(
            *MACHINE_DAY_KEY,
            "reading_count",
            _utilization_percent().alias("equipment_utilization"),
            "fuel_total",
        )

    def _add(self, parsed: DataFrame, batch_id: int, config: StreamConfig) -> None:
        with staging(self._totals.spark) as stage:
            batch_totals = stage(
                UsageTotals.of(
                    normalize_readings(parsed), *MACHINE_DAY_KEY, "rejection"
                )
            )
            if not (rejected := rejected_files(batch_totals)).isEmpty():
                self.quarantine.upsert(rejected)
            self._totals.add(
                accepted_rows(batch_totals).dropna(subset=MACHINE_DAY_KEY),
                batch_id,
                config,
            )


def _utilization_percent() -> Column:
    return percent(col("active_count"), col("reading_count"))
