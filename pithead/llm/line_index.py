"""Per-line document frequencies, persisted on shared storage as an LSM tree of sorted runs keyed by line hash."""

import functools
import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, zeroifnull
from pyspark.sql.types import BinaryType, LongType, StructType

from pithead.llm.scratch import SCRATCH_WRITE_CONF, materialize_to_scratch
from pithead.operators.frames import empty_dataframe
from pithead.session import session_settings, get_shuffle_partitions
from pithead.storage import SharedPath

RUN_SCHEMA = StructType().add("line_hash", BinaryType()).add("documents", LongType())
RUNS_PER_LEVEL = 2

# Without this setting, Spark re-sorts each run before a sort-merge join.
SORTED_BUCKET_SCAN_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


class LineIndex:
    """A persistent line frequency index, updated incrementally in batches. Supports one writer at a time.

    A run is a Parquet table, bucketed and sorted by `line_hash`, so joins and merges need not shuffle or sort it.
    Each batch adds a run to level 0, and a full level is compacted into a single run in the next level. Changes are
    committed through a small manifest, so a crash leaves the previous state intact. Compacted runs are not deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_documents: int = 10,
        buckets: int | None = None,
    ):
        self._spark = spark
        self._folder = folder
        self._min_documents = min_documents
        self._buckets = buckets or get_shuffle_partitions(spark)
        self.batches = []
        self.levels = []
        version = 0
        while self._manifest(version + 1).exists():
            version += 1
        if version:
            state = json.loads(self._manifest(version).read_text())
            if state["min_documents"] != min_documents:
                raise ValueError(
                    f"The index in {folder} counts up to {state['min_documents']} documents"
                )
            self._buckets = state["buckets"]
            self.batches = state["batches"]
            self.levels = state["levels"]

    def add(self, lines: DataFrame, batch_id: str) -> None:
        """Add the document counts per `line_hash` for a batch of new documents. A repeated `batch_id` is a no-op.

        Lines that already reach `min_documents` in a run need no further counting, so they are filtered out with a
        sort-merge anti join against each run and only the remaining counts are stored.
        """
        if batch_id in self.batches:
            return
        counts = lines.groupBy("line_hash").agg(
            count_distinct("document").alias("documents")
        )
        # Materialize, or the optimizer may push the joins below the aggregation and send all copies of a line to one task.
        counts = materialize_to_scratch(counts, "batch-counts").repartition(
            self._buckets, "line_hash"
        )
        for run in self._runs():
            frequent = self._read(run).filter(col("documents") >= self._min_documents)
            counts = counts.join(frequent.hint("merge"), "line_hash", "left_anti")
        levels = self._with_run(self.levels, self._write(counts))
        batches = [*self.batches, batch_id]
        state = {
            "min_documents": self._min_documents,
            "buckets": self._buckets,
            "batches": batches,
            "levels": levels,
        }
        self._manifest(len(batches)).publish_text(json.dumps(state))
        self.levels, self.batches = levels, batches

    def frequent_lines(self) -> DataFrame:
        """Return each `line_hash` that occurs in at least `min_documents` indexed documents."""
        return (
            self._merged(self._runs())
            .filter(col("documents") >= self._min_documents)
            .select("line_hash")
        )

    def _with_run(self, levels: list[list[str]], run: str) -> list[list[str]]:
        lowest_level, *higher_levels = levels or [[]]
        if len(lowest_level) + 1 < RUNS_PER_LEVEL:
            return [[*lowest_level, run], *higher_levels]
        return [
            [],
            *self._with_run(
                higher_levels, self._write(self._merged([*lowest_level, run]))
            ),
        ]

    def _runs(self) -> list[str]:
        return [run for level in self.levels for run in level]

    def _merged(self, runs: list[str]) -> DataFrame:
        def merge(left: DataFrame, right: DataFrame) -> DataFrame:
            joined = left.hint("merge").join(
                right.withColumnRenamed("documents", "more"), "line_hash", "full"
            )
            return joined.select(
                "line_hash",
                (zeroifnull("documents") + zeroifnull("more")).alias("documents"),
            )

        return (
            functools.reduce(merge, map(self._read, runs))
            if runs
            else empty_dataframe(self._spark, RUN_SCHEMA)
        )

    def _write(self, counts: DataFrame) -> str:
        run = f"run-{uuid.uuid4().hex}"
        with session_settings(
            self._spark, SCRATCH_WRITE_CONF | SORTED_BUCKET_SCAN_CONF
        ), self._table_name() as table:
            writer = counts.write.bucketBy(self._buckets, "line_hash").sortBy(
                "line_hash"
            )
            writer.saveAsTable(table, "parquet", path=f"{self._folder}/{run}")
        return run

    def _read(self, run: str) -> DataFrame:
        location = f"{self._folder}/{run}".replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as table:
            self._spark.sql(
                f"CREATE TABLE {table} ({RUN_SCHEMA.toDDL()}) USING parquet "
                f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self._buckets} BUCKETS LOCATION '{location}'"
            )
            return self._spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark tracks bucketing only in its catalog. The table is external, so dropping it keeps the data files.
        """
        table = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")

    def _manifest(self, version: int) -> SharedPath:
        return SharedPath(self._spark, f"{self._folder}/manifest-{version:08d}.json")
