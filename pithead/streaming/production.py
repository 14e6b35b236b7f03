"""Incrementally update daily production as logs are corrected and dumps are redelivered.

Both jobs store the current logs alongside their daily totals. A micro-batch recomputes only the mine-days
where a log is added or removed. Totals are committed before logs, so a batch retried after a crash either
reapplies the same changes or finds nothing newer than the stored data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    collect_set,
    explode,
    inline,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from pithead.operators.joins import filter_by_keys, salted_join, hint_shuffle_if_large
from pithead.operators.ranking import latest_per_key
from pithead.plans.corrections import CHANGE_ORDER, void_batches, get_latest_changes
from pithead.plans.daily import DAILY_PRODUCTION_SCHEMA, daily_production
from pithead.schemas import METRICS_KEY, SHIFT_LOG_SCHEMA, TABLE_SCHEMAS
from pithead.sinks.keyed_table import DELETED_COLUMN, KeyedTable
from pithead.sources.deliveries import (
    REJECTED_FILE_SCHEMA,
    accepted_rows,
    rejected_files,
)
from pithead.sources.sql_dump import read_dumps
from pithead.storage import staging
from pithead.streaming.runner import StreamConfig, get_batch_files, stream_file_paths

DUMP_KEY = ["site_id", "file_name"]


class CorrectedProduction:
    """Daily production updated from a stream of log corrections. Each correction batch must arrive complete.

    `logs` holds each log with the change that produced it, and `quarantine` holds the rows of rejected batches.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.logs = KeyedTable(
            spark, f"{folder}/logs", TABLE_SCHEMAS["log_changes"], ["log_id"]
        )
        self.totals = KeyedTable(
            spark, f"{folder}/totals", DAILY_PRODUCTION_SCHEMA, METRICS_KEY
        )
        self.quarantine = KeyedTable(
            spark, f"{folder}/quarantine", TABLE_SCHEMAS["log_changes"], ["change_id"]
        )

    def seed(self, logs: DataFrame) -> None:
        """Initialize the tables from `logs`, unless they have already been written."""
        self.totals.seeded(daily_production(logs))
        self.logs.seeded(logs.withColumns({name: lit(None) for name in CHANGE_ORDER}))

    def start(
        self, changes: DataFrame, mines: DataFrame, config: StreamConfig
    ) -> StreamingQuery:
        """Start the streaming query. Out-of-order changes older than a log's stored version are ignored."""
        return config.for_each_batch(
            changes, lambda batch, _: self._apply(batch, mines)
        )

    def read(self) -> DataFrame:
        return self.totals.read()

    def _apply(self, batch: DataFrame, mines: DataFrame) -> None:
        with staging(self.logs.spark) as stage:
            changes = stage(batch)
            rejected_batches = stage(void_batches(changes, mines))
            if not rejected_batches.isEmpty():
                self.quarantine.upsert(
                    salted_join(changes, rejected_batches, ["batch_id"], "left_semi")
                )
            existing = filter_by_keys(self.logs.read(), changes, ["log_id"])
            # Null sorts first inside a struct, so any change is newer than a seeded or unknown log.
            newer_changes = (
                get_latest_changes(changes, rejected_batches)
                .join(
                    existing.select("log_id", struct("*").alias("old")),
                    "log_id",
                    "left",
                )
                .filter(
                    struct(*CHANGE_ORDER)
                    > struct(*[f"old.{name}" for name in CHANGE_ORDER])
                )
            )
            preimage = col("old").withField("enters", lit(False))
            postimage = struct(*existing.columns, lit(True).alias("enters"))
            changelog = newer_changes.select(
                inline(array_compact(array(preimage, postimage)))
            )
            _apply_log_changes(self.logs, self.totals, stage(changelog))


class DumpIngest:
    """Daily production computed from SQL dumps in a landing folder.

    Files with the same site and name are versions of one dump, and only the latest version containing logs is used;
    `dumps` records its file ID and log dates. Rejected files are recorded in `quarantine`, but are not moved and
    never supersede an earlier version.
    """

    def __init__(self, spark: SparkSession, folder: str):
        log_schema = (
            f"file_id bigint, file_name string, tuple_no bigint, {SHIFT_LOG_SCHEMA}"
        )
        dump_schema = (
            "site_id bigint, file_name string, file_id bigint, dates array<date>"
        )
        self.dumps = KeyedTable(spark, f"{folder}/dumps", dump_schema, DUMP_KEY)
        self.logs = KeyedTable(
            spark, f"{folder}/logs", log_schema, ["date", "file_id", "tuple_no"]
        )
        self.totals = KeyedTable(
            spark, f"{folder}/totals", DAILY_PRODUCTION_SCHEMA, METRICS_KEY
        )
        self.quarantine = KeyedTable(
            spark, f"{folder}/quarantine", REJECTED_FILE_SCHEMA, ["file_id"]
        )

    def start(self, landing_folder: str, config: StreamConfig) -> StreamingQuery:
        """Start ingesting SQL dumps from `landing_folder`."""
        paths = stream_file_paths(self.logs.spark, landing_folder)
        return config.for_each_batch(
            paths, lambda batch, _: self._apply(read_dumps(get_batch_files(batch)))
        )

    def read(self) -> DataFrame:
        return self.totals.read()

    def _apply(self, parsed: DataFrame) -> None:
        with staging(self.logs.spark) as stage:
            parsed = stage(parsed)
            accepted = accepted_rows(parsed)
            rejected = rejected_files(parsed)
            if not rejected.isEmpty():
                self.quarantine.upsert(rejected)
            files = accepted.groupBy(*DUMP_KEY, "file_id").agg(
                sort_array(collect_set("date")).alias("dates")
            )
            existing = filter_by_keys(self.dumps.read(), accepted, DUMP_KEY).hint(
                "merge"
            )
            newer_dumps = stage(
                latest_per_key(files, DUMP_KEY, ["file_id"])
                .join(
                    existing.select(*DUMP_KEY, struct("file_id", "dates").alias("old")),
                    DUMP_KEY,
                    "left",
                )
                .filter(col("old").isNull() | (col("file_id") > col("old.file_id")))
            )
            superseded_keys = newer_dumps.select(
                explode("old.dates").alias("date"), "old.file_id"
            )
            deletes = filter_by_keys(
                self.logs.read(),
                superseded_keys,
                ["date", "file_id"],
                many_per_key=True,
            )
            # Safe to broadcast because the number of files per micro-batch is bounded.
            inserts = accepted.join(
                broadcast(newer_dumps.select("file_id")), "file_id"
            ).withColumn("enters", lit(True))
            _apply_log_changes(
                self.logs,
                self.totals,
                stage(deletes.withColumn("enters", lit(False)).unionByName(inserts)),
            )
            self.dumps.upsert(newer_dumps.drop("old"))


def _apply_log_changes(
    logs: KeyedTable, totals: KeyedTable, changelog: DataFrame
) -> None:
    """Upsert `changelog` rows where `enters` is true, delete the rest, and recompute the affected mine-day totals."""
    upserts = changelog.filter("enters").drop("enters")
    affected_day_logs = filter_by_keys(
        logs.read(), changelog, METRICS_KEY, many_per_key=True
    )
    unchanged = affected_day_logs.join(
        hint_shuffle_if_large(changelog), logs.keys, "left_anti"
    )
    days_with_deletes = changelog.filter("NOT enters").select(*METRICS_KEY).distinct()
    daily_totals = daily_production(unchanged.unionByName(upserts)).join(
        days_with_deletes, METRICS_KEY, "full"
    )
    totals.upsert(daily_totals.withColumn(DELETED_COLUMN, col("log_count").isNull()))
    logs.upsert(changelog.withColumn(DELETED_COLUMN, ~col("enters")), order=["enters"])
