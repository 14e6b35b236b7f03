"""Incrementally merge recomputed mine-days into the stored daily metrics, minimizing reads and writes."""

import datetime
import functools
import operator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    date_sub,
    least,
    lit,
    struct,
    when,
)

from pithead.functions.clock import date_literal
from pithead.functions.measures import DEFAULT_RULES, MetricRules, weather_impact
from pithead.plans.metrics import with_mine_baseline
from pithead.schemas import DAILY_METRICS_SCHEMA, METRICS_KEY, MINE_KEY
from pithead.sinks.keyed_table import DELETED_COLUMN, KeyedTable, Progress
from pithead.storage import materialize

# Number of days before and after the recomputed date range to include in the initial scan.
NEARBY_DAYS = 21

# Relative tolerance, well above the floating-point error caused by summing rows in a different order.
SUM_TOLERANCE = 1e-11


def metrics_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the daily metrics table, keyed by date, mine and site."""
    return KeyedTable(spark, folder, DAILY_METRICS_SCHEMA, METRICS_KEY)


def revise_metrics(
    metrics: KeyedTable,
    days: DataFrame,
    rules: MetricRules = DEFAULT_RULES,
    progress: Progress | None = None,
) -> None:
    """Atomically upsert the changed metrics and commit `progress`. Nothing is written if no rows changed."""
    stored = metrics.read() if metrics.version().base else None
    if not (changed := changed_metrics(stored, days, rules)).isEmpty():
        metrics.upsert(changed, progress=progress)


def changed_metrics(
    stored: DataFrame | None, days: DataFrame, rules: MetricRules = DEFAULT_RULES
) -> DataFrame:
    """Return the rows to upsert in order to merge `days` into `stored`, excluding unchanged rows.

    `days` contains same-day metrics or, where `DELETED_COLUMN` is true, keys to delete. Weather impact depends on
    a mine's previous logged dates, however old, so baselines use stored rows and later stored rows are recomputed.
    """
    updates = (
        days
        if DELETED_COLUMN in days.columns
        else days.withColumn(DELETED_COLUMN, lit(False))
    )
    if stored is None:
        return materialize(
            _with_weather_impact(updates.filter(~col(DELETED_COLUMN)), rules),
            "changed-metrics",
        )

    updates = materialize(updates, "recomputed-days")
    measure_columns = [name for name in stored.columns if name not in METRICS_KEY]
    existing = _read_baseline_context(stored, updates, rules).select(
        *METRICS_KEY, struct(*measure_columns).alias("old")
    )
    is_stored_only = col(DELETED_COLUMN).isNull()
    same_day_columns = [name for name in measure_columns if name in updates.columns]
    merged_values = {
        name: when(is_stored_only, col("old")[name]).otherwise(col(name))
        for name in same_day_columns
    }
    first_recomputed_date = F.min(when(~is_stored_only, col("date"))).over(
        Window.partitionBy(*MINE_KEY)
    )
    merged = (
        updates.join(existing, METRICS_KEY, "full")
        .withColumns(
            {**merged_values, "can_change": col("date") >= first_recomputed_date}
        )
        .fillna(False, [DELETED_COLUMN])
    )
    is_unchanged = functools.reduce(
        operator.and_,
        [_is_close_null_safe(col(name), col("old")[name]) for name in measure_columns],
    )
    should_write = when(col(DELETED_COLUMN), col("old").isNotNull()).otherwise(
        col("can_change") & ~is_unchanged
    )
    return materialize(
        _with_weather_impact(merged, rules)
        .filter(should_write)
        .drop("old", "can_change"),
        "changed-metrics",
    )


def _with_weather_impact(df: DataFrame, rules: MetricRules) -> DataFrame:
    with_decimal_tons = df.withColumn(
        "tons", col("total_production_daily").cast("decimal(20,2)")
    )
    with_baseline = with_mine_baseline(
        with_decimal_tons, rules, also_by=[DELETED_COLUMN]
    )
    impact = weather_impact(col("baseline_tons"), rules)
    return with_baseline.withColumn("weather_impact", impact).drop(
        "tons", "baseline_tons"
    )


def _read_baseline_context(
    stored: DataFrame, days: DataFrame, rules: MetricRules
) -> DataFrame:
    """Read stored rows for the mines in `days`, covering their date range plus one baseline window on each side.

    Only nearby dates are scanned, unless some mine has too few rows in that range.
    """
    min_date, max_date = days.agg(F.min("date"), F.max("date")).first()
    start_date, end_date = (
        date_literal(date or datetime.date.today()) for date in (min_date, max_date)
    )
    date = col("date")
    required_rows = rules.baseline_rows - 1
    out_of_range_filters = {
        "before": date < date_sub(start_date, NEARBY_DAYS),
        "after": date > date_add(end_date, NEARBY_DAYS),
    }
    date_ranges = days.groupBy(*MINE_KEY).agg(
        F.min(date).alias("first_date"), F.max(date).alias("last_date")
    )
    nearby_rows = stored.filter(
        ~out_of_range_filters["before"] & ~out_of_range_filters["after"]
    )
    count_before = count_if(date < col("first_date"))
    count_after = count_if(date > col("last_date"))
    counts = (
        date_ranges.join(nearby_rows, MINE_KEY, "left")
        .groupBy(*MINE_KEY)
        .agg(count_before.alias("before"), count_after.alias("after"))
    )
    context = nearby_rows.join(date_ranges, MINE_KEY, "left_semi")
    for side, min_count in (
        counts.agg(*[F.min(side).alias(side) for side in out_of_range_filters])
        .first()
        .asDict()
        .items()
    ):
        if min_count is not None and min_count < required_rows:
            context = context.union(
                stored.filter(out_of_range_filters[side]).join(
                    counts.filter(col(side) < required_rows), MINE_KEY, "left_semi"
                )
            )
    return context


def _is_close_null_safe(new: Column, old: Column) -> Column:
    is_close = F.abs(new - old) < SUM_TOLERANCE * least(F.abs(new), F.abs(old))
    return new.eqNullSafe(old) | is_close.eqNullSafe(True)
