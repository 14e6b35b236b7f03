"""Resumable month-by-month backfill of daily metrics."""

import datetime
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pithead.functions.clock import date_literal, month_start
from pithead.functions.measures import DEFAULT_RULES, MetricRules
from pithead.plans.daily import (
    SITE_CONDITIONS_SCHEMA,
    machine_days,
    mine_days,
    build_site_conditions,
)
from pithead.plans.metrics import metrics_from_conditions, with_mine_baseline
from pithead.schemas import DAILY_METRICS_SCHEMA, METRICS_KEY
from pithead.sinks.keyed_table import KeyedTable
from pithead.sinks.layouts import append_partitioned

BACKFILLED_METRICS_SCHEMA = f"{DAILY_METRICS_SCHEMA}, run_no int"
MINE_DAYS_SCHEMA = "site_id bigint, date date, mine_id bigint, tons decimal(38,2), average_quality_grade double, baseline_tons double"

logger = logging.getLogger(__name__)


def backfill_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the daily metrics table, where `run_no` identifies the backfill run that wrote each row."""
    return KeyedTable(spark, folder, BACKFILLED_METRICS_SCHEMA, METRICS_KEY)


def backfill_metrics(
    table: KeyedTable,
    logs: DataFrame,
    readings: DataFrame,
    weather: DataFrame,
    rules: MetricRules = DEFAULT_RULES,
) -> list[datetime.date]:
    """Backfill the months missing from `table`, oldest first, and return them. `readings` must already be validated.

    The sources are read once and staged as daily aggregates alongside the table, so a resumed run does not
    rescan the readings. Baselines use the full history of earlier logs. Each month's rows and progress marker
    are committed atomically, so an interruption cannot lose or duplicate data.
    """
    progress = table.version().progress
    completed_months, staging_ids = progress.get("months", []), progress.get(
        "aggregates", {}
    )
    logged_months = [
        row.month_start for row in logs.select(month_start()).distinct().collect()
    ]
    missing_months = sorted(
        month for month in logged_months if month.isoformat() not in completed_months
    )
    if not missing_months:
        return []

    if unstaged_months := [
        month for month in missing_months if month.isoformat() not in staging_ids
    ]:
        staging_id = uuid.uuid4().hex
        month_filter = month_start().isin(*map(date_literal, unstaged_months))
        production = with_mine_baseline(mine_days(logs), rules).filter(month_filter)
        conditions = build_site_conditions(
            machine_days(readings.filter(month_filter), rules),
            weather.filter(month_filter),
        )
        for dataset, df in (("mine_days", production), ("conditions", conditions)):
            append_partitioned(
                df.withColumn("month", month_start()),
                f"{table.folder}/{dataset}/{staging_id}",
                ["month"],
            )
        staging_ids = staging_ids | {
            month.isoformat(): staging_id for month in unstaged_months
        }
    run_no = progress.get("runs", 0) + 1
    table.commit(table.version(), {"runs": run_no, "aggregates": staging_ids})

    for month in missing_months:
        production, conditions = (
            table.spark.read.schema(f"{schema}, month string")
            .parquet(f"{table.folder}/{dataset}/{staging_ids[month.isoformat()]}")
            .filter(col("month") == month.isoformat())
            for dataset, schema in (
                ("mine_days", MINE_DAYS_SCHEMA),
                ("conditions", SITE_CONDITIONS_SCHEMA),
            )
        )
        completed_months = [*completed_months, month.isoformat()]
        table.insert(
            metrics_from_conditions(production, conditions, rules).withColumn(
                "run_no", lit(run_no)
            ),
            {"months": completed_months},
        )
        logger.info("Run %d committed the month of %s.", run_no, month)
    return missing_months
