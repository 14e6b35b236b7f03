"""Spark session defaults. These only tune performance; the library gives the same results in any session."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# Input files are a few kilobytes each; the default open cost of 4 MB would pack only 32 into a partition.
SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "256k"}

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    **SMALL_FILE_SETTINGS,
    # Together these let streams and repeated steps reuse generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session with the library's defaults, overridden by `settings`."""
    spark = (
        SparkSession.builder.appName("pithead")
        .config(map={**DEFAULTS, **(settings or {})})
        .getOrCreate()
    )
    limit_listing_tasks(spark)
    return spark


def limit_listing_tasks(spark: SparkSession) -> None:
    """Limit the session's file listing parallelism to a few tasks per core, unless it is already configured.

    By default Spark starts one task per file, up to 10,000, and each returns kilobytes of statistics to the driver.
    """
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    spark.conf.set(
        key,
        spark.conf.get(key, str(max(32, 4 * spark.sparkContext.defaultParallelism))),
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `settings`, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def small_file_packing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily pack hundreds of small files into each partition, unless the open cost is already configured."""
    return session_settings(
        spark,
        {key: spark.conf.get(key, value) for key, value in SMALL_FILE_SETTINGS.items()},
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions before adaptive coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
