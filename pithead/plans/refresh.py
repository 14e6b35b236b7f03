"""Incrementally refresh stored daily metrics after log corrections, reading and writing only affected data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, inline, struct

from pithead.functions.measures import DEFAULT_RULES, MetricRules
from pithead.operators.joins import filter_by_keys, hint_shuffle_if_large
from pithead.plans.corrections import (
    CHANGE_ORDER,
    log_table,
    store_rejected_batches,
    get_latest_changes,
)
from pithead.plans.daily import (
    SITE_CONDITIONS_SCHEMA,
    machine_days,
    mine_days,
    build_site_conditions,
)
from pithead.plans.metrics import (
    metrics_from_conditions,
    same_day_columns,
    with_conditions,
    with_mine_baseline,
)
from pithead.plans.revision import metrics_table, revise_metrics
from pithead.schemas import DAY_SITE_KEY, METRICS_KEY
from pithead.sinks.keyed_table import DELETED_COLUMN, KeyedTable
from pithead.storage import materialize


class CorrectedMetrics:
    """Maintains daily `metrics`, their source `logs` and site `conditions` (fleet totals and rainfall per site-day).

    Readings and weather are read once, when the tables are seeded. A refresh needs neither.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: MetricRules = DEFAULT_RULES
    ):
        self.logs = log_table(spark, f"{folder}/logs")
        self.conditions = KeyedTable(
            spark, f"{folder}/conditions", SITE_CONDITIONS_SCHEMA, DAY_SITE_KEY
        )
        self.metrics = metrics_table(spark, f"{folder}/metrics")
        self._rules = rules

    def seed(self, logs: DataFrame, readings: DataFrame, weather: DataFrame) -> None:
        """Seed any uninitialized tables. `readings` must already be validated, as in the cleaned readings table."""
        self.logs.seeded(logs)
        self.conditions.seeded(
            build_site_conditions(machine_days(readings, self._rules), weather)
        )
        daily_df = with_mine_baseline(mine_days(logs), self._rules)
        self.metrics.seeded(
            metrics_from_conditions(daily_df, self.conditions.read(), self._rules)
        )

    def refresh(self, changes: DataFrame, mines: DataFrame) -> None:
        """Apply `changes` to the logs and incrementally update the metrics to match a full rebuild.

        Corrections identical to the stored log are dropped, so reapplying changes writes no rows. Only the
        old and new mine-days of each changed log are reaggregated. The metrics are committed before the logs: if
        the job fails between commits, a retry can still find each log's original mine-day.
        """
        rejected_batches = hint_shuffle_if_large(
            store_rejected_batches(self.logs, changes, mines)
        )
        latest_changes = materialize(
            get_latest_changes(changes, rejected_batches).drop(*CHANGE_ORDER),
            "corrections",
        )
        existing_logs = self.logs.read()
        log_struct = struct(*existing_logs.columns)
        matched_logs = filter_by_keys(existing_logs, latest_changes, ["log_id"]).select(
            "log_id", log_struct.alias("old")
        )
        log_diffs = latest_changes.select("log_id", log_struct.alias("new")).join(
            matched_logs, "log_id", "left"
        )
        log_diffs = materialize(
            log_diffs.filter(~col("new").eqNullSafe(col("old"))),
            "effective-corrections",
        )
        if log_diffs.isEmpty():
            return

        corrected_logs = log_diffs.select("new.*")
        affected_keys = log_diffs.select(
            inline(array_compact(array("old", "new")))
        ).select(*METRICS_KEY)
        affected_day_logs = filter_by_keys(
            existing_logs, affected_keys, METRICS_KEY, many_per_key=True
        )
        unchanged_logs = affected_day_logs.join(
            hint_shuffle_if_large(corrected_logs), "log_id", "left_anti"
        )
        daily_df = affected_keys.distinct().join(
            mine_days(unchanged_logs.unionByName(corrected_logs)), METRICS_KEY, "left"
        )
        recomputed_metrics = with_conditions(
            daily_df,
            filter_by_keys(self.conditions.read(), affected_keys, DAY_SITE_KEY),
        )
        is_deleted = col("log_count").isNull().alias(DELETED_COLUMN)
        revise_metrics(
            self.metrics,
            recomputed_metrics.select(*same_day_columns(), is_deleted),
            self._rules,
        )
        self.logs.upsert(corrected_logs)
