"""Deduplicate sensor readings, regardless of how often or how late they are redelivered."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pithead.functions.clock import date_literal
from pithead.operators.frames import empty_dataframe
from pithead.plans.daily import valid_readings
from pithead.sinks.layouts import append_partitioned
from pithead.storage import SharedPath, staging
from pithead.streaming.runner import StreamConfig

READING_SCHEMA = "site_id bigint, equipment_id string, reading_time timestamp_ntz, status string, fuel_consumption double"

# Maximum number of 8-byte row hashes to broadcast.
MAX_BROADCAST_HASHES = 2_000_000


class DeduplicatedReadings:
    """Distinct valid readings, stored as a Parquet table partitioned by date.

    Duplicates can arrive arbitrarily late, and an unbounded state store would outgrow the table itself. Instead,
    each micro-batch is anti-joined against the affected date partitions and only new rows are appended. This also
    makes batch retries idempotent, even after a partial write.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._schema = StructType.fromDDL(READING_SCHEMA)

    def start(self, sensors: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start deduplicating raw readings. Timestamps are compared by value, regardless of their format."""
        readings = valid_readings(sensors).select(*self._schema.names)
        return config.for_each_batch(readings, lambda batch, _: self._append_new(batch))

    def read(self) -> DataFrame:
        return self._scan(
            [self._folder] if SharedPath(self._spark, self._folder).exists() else []
        )

    def _append_new(self, batch: DataFrame) -> None:
        date = col("reading_time").cast("date")
        with staging(self._spark) as stage:
            incoming = stage(batch.distinct())
            candidate_counts_by_date = {
                day: count
                for day, count in incoming.groupBy(date).count().collect()
                if SharedPath(self._spark, self._date_folder(day)).exists()
            }
            partition_exists = date.isin(*map(date_literal, candidate_counts_by_date))
            candidates = incoming.filter(partition_exists)
            existing = self._scan(
                [self._date_folder(day) for day in candidate_counts_by_date]
            )
            if sum(candidate_counts_by_date.values()) <= MAX_BROADCAST_HASHES:
                existing = _prefilter_by_hash(existing, candidates)
            is_duplicate = [
                candidates[name].eqNullSafe(existing[name])
                for name in self._schema.names
            ]
            new_readings = incoming.filter(~partition_exists).union(
                candidates.join(existing, is_duplicate, "left_anti")
            )
            append_partitioned(
                new_readings.withColumn("date", date), self._folder, ["date"]
            )

    def _date_folder(self, day: datetime.date) -> str:
        return f"{self._folder}/date={day}"

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_dataframe(self._spark, self._schema)
        return (
            self._spark.read.schema(self._schema)
            .parquet(*folders)
            .select(*self._schema.names)
        )


def _prefilter_by_hash(existing: DataFrame, candidates: DataFrame) -> DataFrame:
    """Filter out existing rows whose hash matches no candidate during the scan, to avoid shuffling them."""
    hashes = broadcast(candidates.select(xxhash64(*candidates.columns).alias("hash")))
    return existing.join(
        hashes, xxhash64(*existing.columns) == col("hash"), "left_semi"
    )
