"""Incrementally load logs, readings and weather into history tables and update the derived metrics."""

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from pithead.functions.measures import DEFAULT_RULES, MetricRules
from pithead.operators.joins import filter_by_keys, key_range_filter
from pithead.operators.ranking import latest_per_key
from pithead.plans.daily import (
    known_weather,
    machine_days,
    mine_days,
    normalize_readings,
    valid_readings,
)
from pithead.plans.metrics import same_day_columns, with_fleet_and_rainfall
from pithead.plans.revision import metrics_table, revise_metrics
from pithead.schemas import (
    DAY_SITE_KEY,
    MACHINE_DAY_KEY,
    METRICS_KEY,
    SHIFT_LOG_SCHEMA,
    TABLE_SCHEMAS,
)
from pithead.session import small_file_packing
from pithead.sinks.keyed_table import KeyedTable
from pithead.sinks.problems import write_issues
from pithead.sources.deliveries import (
    SourceFiles,
    accepted_rows,
    rejected_files,
    write_rejected_files,
)
from pithead.sources.sensor_csv import read_sensor_files
from pithead.sources.sql_dump import read_dumps
from pithead.sources.weather_json import (
    request_error,
    find_unusable_responses,
    parse_daily_weather,
    with_entries,
)
from pithead.storage import materialize

MACHINE_USAGE_SCHEMA = "site_id bigint, date date, equipment_id string, equipment_utilization double, fuel_total double"


class PrecedenceTable(KeyedTable):
    """A keyed table whose rows are replaced only by rows with higher `precedence` values. Nulls sort first."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        precedence: Sequence[str],
    ):
        super().__init__(
            spark,
            folder,
            ", ".join([schema, *(f"{name} bigint" for name in precedence)]),
            keys,
        )
        self._precedence = list(precedence)

    def offer(self, df: DataFrame) -> None:
        """Upsert the latest row per key if it is new or has higher precedence than the stored row.

        Precedence columns missing from `df` are treated as null.
        """
        candidates = df.withColumns(
            {name: lit(None) for name in self._precedence if name not in df.columns}
        )
        updates = materialize(
            latest_per_key(candidates.to(self.schema), self.keys, self._precedence),
            "offered",
        )
        if self.version().base:
            sort_key = struct(*self._precedence)
            existing_rows = filter_by_keys(self.read(), updates, self.keys).select(
                *self.keys, sort_key.alias("stored")
            )
            newer_rows = updates.join(existing_rows, self.keys, "left").filter(
                col("stored").isNull() | (sort_key > col("stored"))
            )
            updates = materialize(newer_rows.drop("stored"), "winners")
        if not updates.isEmpty():
            self.upsert(updates)


class ProductionHistory:
    """Deduplicated history tables for logs, machine-days and weather, and the daily `metrics` derived from them.

    The highest `file_id` takes precedence per shift or machine-day, and the latest response per weather day. Both
    override the seed tables, so the result is independent of delivery order and batching across runs.
    A run reads only its own input and the affected stored site-days; a retry, for example after a crash,
    writes only what is still missing. The metrics table checkpoints the last processed commit of each source table.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: MetricRules = DEFAULT_RULES
    ):
        self._folder, self._rules = folder, rules
        self._shifts = PrecedenceTable(
            spark,
            f"{folder}/shifts",
            SHIFT_LOG_SCHEMA,
            [*METRICS_KEY, "shift"],
            ["file_id", "tuple_no", "log_id"],
        )
        self._machines = PrecedenceTable(
            spark,
            f"{folder}/machine_days",
            MACHINE_USAGE_SCHEMA,
            [*DAY_SITE_KEY, "equipment_id"],
            ["file_id"],
        )
        self._weather = PrecedenceTable(
            spark,
            f"{folder}/weather",
            TABLE_SCHEMAS["weather_daily"],
            DAY_SITE_KEY,
            ["response_id", "entry_no"],
        )
        self.metrics = metrics_table(spark, f"{folder}/metrics")

    def load_tables(
        self, logs: DataFrame, sensors: DataFrame, weather: DataFrame
    ) -> None:
        """Backfill from typed tables of historical logs, raw readings and weather."""
        self._load(
            logs,
            machine_days(valid_readings(sensors), self._rules),
            known_weather(weather),
        )

    def load_deliveries(
        self, dumps: SourceFiles, sensor_files: SourceFiles, responses: DataFrame
    ) -> None:
        """Load new files and weather responses, recording invalid ones in `rejected_files` and `unusable_weather`."""
        with small_file_packing(self.metrics.spark):
            logs = materialize(read_dumps(dumps), "dumped-logs")
            readings = normalize_readings(read_sensor_files(sensor_files))
            machines = materialize(
                machine_days(readings, self._rules, ["file_id", "rejection"]),
                "machine-days",
            )
        weather_responses = responses.select(
            "response_id",
            "site_id",
            "body",
            request_error(col("http_status")).alias("error"),
        )
        weather_responses = materialize(
            with_entries(weather_responses), "decoded-weather"
        )
        write_rejected_files(
            rejected_files(logs).union(rejected_files(machines)), self._folder
        )
        write_issues(
            find_unusable_responses(weather_responses),
            f"{self._folder}/unusable_weather",
            "Unusable weather responses",
        )
        weather = parse_daily_weather(weather_responses.filter(col("error").isNull()))
        self._load(
            accepted_rows(logs),
            accepted_rows(machines).dropna(subset=MACHINE_DAY_KEY),
            weather,
        )

    def _load(self, logs: DataFrame, machines: DataFrame, weather: DataFrame) -> None:
        tables = self._shifts, self._machines, self._weather
        for table, df in zip(tables, (logs, machines, weather)):
            table.offer(df)
        latest_commits = [table.version().number for table in tables]
        processed_commits = self.metrics.version().progress.get(
            "commits", [0] * len(tables)
        )
        if latest_commits == processed_commits:
            return

        logs, machines, weather = (table.read() for table in tables)
        if any(processed_commits):
            changed_keys = (
                table.keys_written_since(commit).select(*DAY_SITE_KEY)
                for table, commit in zip(tables, processed_commits)
            )
            affected_keys = materialize(
                functools.reduce(DataFrame.union, changed_keys).distinct(),
                "touched-days",
            )
            logs = filter_by_keys(logs, affected_keys, DAY_SITE_KEY)
            in_key_range = key_range_filter(affected_keys, DAY_SITE_KEY)
            machines = machines.filter(in_key_range)
            weather = weather.filter(in_key_range)
        daily_df = with_fleet_and_rainfall(mine_days(logs), machines, weather).select(
            *same_day_columns()
        )
        revise_metrics(self.metrics, daily_df, self._rules, {"commits": latest_commits})
