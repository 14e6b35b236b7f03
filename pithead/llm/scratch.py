"""Intermediate tables and Spark settings for jobs that shuffle roughly the full corpus size at each step."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pithead.session import session_settings
from pithead.storage import Stage, materialize, staging

PYTHON_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
SCRATCH_WRITE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    PYTHON_BATCH_BYTES: "16m",
}


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size for Python workers from 64 MB to 8 MB, unless the session already sets it.

    The setting is not restored, because lazy DataFrames are evaluated after the operator returns. It does not
    affect results.
    """
    spark.conf.set(PYTHON_BATCH_BYTES, spark.conf.get(PYTHON_BATCH_BYTES, "8m"))


def materialize_to_scratch(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` in the shared scratch directory and clean up its shuffle files.

    The materialized copy survives executor loss, and only one step's shuffle files are on disk at a time.
    """
    with session_settings(df.sparkSession, SCRATCH_WRITE_CONF):
        return materialize(df, label)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Stage]:
    """Yield a staging function like `materialize_to_scratch` whose tables are deleted on exit.

    Results used outside the `with` block must not depend on these tables.
    """
    with staging(spark) as stage:

        def stage_with_scratch_conf(df: DataFrame) -> DataFrame:
            with session_settings(spark, SCRATCH_WRITE_CONF):
                return stage(df)

        yield stage_with_scratch_conf
