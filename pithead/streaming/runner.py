"""Streaming sources and the shared query launcher for all streaming jobs.

No job sets a watermark, because uploads can arrive weeks late and must still be processed. State therefore never
expires within a stream: Spark keeps it on executor disks and tracks every file name in memory. Starting a new
period bounds both; see `StreamConfig`.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pithead.schemas import TABLE_SCHEMAS
from pithead.session import SMALL_FILE_SETTINGS, limit_listing_tasks, session_settings
from pithead.sources.deliveries import SourceFiles, estimate_uncompressed_bytes

MAX_FILES_PER_BATCH = 10_000

# Raise maxFileAge: by default Spark ignores files last modified more than a week before the newest file.
_FILE_SOURCE_OPTIONS = {
    "maxFilesPerTrigger": MAX_FILES_PER_BATCH,
    "recursiveFileLookup": True,
    "maxFileAge": "36500d",
}

# Streaming defaults, applied unless already set on the session.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_GLOB_CHARACTER = r"[\\*?\[\]{}]"
_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint and trigger configuration for a streaming query.

    With an `interval` such as "1 minute" the query runs indefinitely; without one it processes all available data
    and stops. Restarting a job with the same `checkpoint` resumes it.

    Spark tracks processed files and state per `period`, such as a month of arrivals. To reset both, send new files
    to a new landing folder and read it with a new period. The job's tables are preserved, and rows of any date are
    still processed.
    """

    checkpoint: str
    interval: str | None = None
    period: str = "first"

    def for_each_batch(
        self, stream: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch's new or updated rows to `handler`, which must be idempotent."""
        spark = stream.sparkSession
        writer = stream.writeStream.outputMode("update").foreachBatch(handler)
        trigger = (
            {"availableNow": True}
            if self.interval is None
            else {"processingTime": self.interval}
        )
        # File sources list each micro-batch in this session, not the query's clone, so the limit must remain set.
        limit_listing_tasks(spark)
        defaults = STREAM_SETTINGS | SMALL_FILE_SETTINGS
        missing_settings = {
            name: value
            for name, value in defaults.items()
            if spark.conf.get(name, None) is None
        }
        with session_settings(spark, missing_settings):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.checkpoint}/{self.period}"
            )


def stream_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Stream rows from Parquet files arriving in `folder`, using the declared schema of `table_name`."""
    return spark.readStream.load(
        folder,
        format="parquet",
        schema=TABLE_SCHEMAS[table_name],
        **_FILE_SOURCE_OPTIONS,
    )


def stream_file_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the `path` and `length` of files arriving in `folder`. Use `get_batch_files` to access their contents."""
    files = spark.readStream.load(
        folder, format="binaryFile", schema=_FILE_LISTING_SCHEMA, **_FILE_SOURCE_OPTIONS
    )
    return files.select("path", "length")


def get_batch_files(batch: DataFrame, site_id: int | None = None) -> SourceFiles:
    """Return a micro-batch's files (at most `MAX_FILES_PER_BATCH`) for the readers that can split large files."""
    sizes = {
        re.sub(_GLOB_CHARACTER, r"\\\g<0>", path): estimate_uncompressed_bytes(
            path, length
        )
        for path, length in batch.collect()
    }
    return SourceFiles(
        batch.sparkSession,
        list(sizes),
        site_id,
        largest_bytes=max(sizes.values(), default=0),
    )
