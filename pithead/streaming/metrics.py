"""Incrementally update daily metrics from the shift log and sensor reading streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from pithead.functions.measures import (
    ACTIVE,
    has_status,
    percent,
    safe_divide,
    total_fuel,
    total_tons,
)
from pithead.operators.joins import filter_by_keys
from pithead.plans.daily import valid_readings
from pithead.plans.metrics import same_day_columns, with_fleet_and_rainfall
from pithead.schemas import (
    DAY_SITE_KEY,
    MACHINE_DAY_KEY,
    METRICS_KEY,
    MINE_DAY_KEY,
    SAME_DAY_METRICS_SCHEMA,
    SITE_DAY_KEY,
)
from pithead.sinks.keyed_table import KeyedTable
from pithead.storage import staging
from pithead.streaming.runner import StreamConfig


class LiveMetrics:
    """Daily metrics, excluding weather impact, updated whenever a log or reading arrives, however late.

    Spark cannot join two streaming aggregations in update mode, so the streams share one aggregation grouped by
    mine-day or machine-day. Updated aggregates are stored per period and then used to recompute the metrics of
    the affected site-days. Every step writes absolute values, so batch retries are idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        base_schema = "site_id bigint, date date, period string"
        mine_day_schema = f"{base_schema}, mine_id bigint, tons decimal(20,2), grade_sum decimal(20,1), grades bigint"
        machine_day_schema = f"{base_schema}, equipment_id string, readings bigint, active bigint, fuel_total double"
        self._mines = KeyedTable(
            spark,
            f"{folder}/mine_days",
            mine_day_schema,
            [*DAY_SITE_KEY, "mine_id", "period"],
        )
        self._machines = KeyedTable(
            spark,
            f"{folder}/machine_days",
            machine_day_schema,
            [*DAY_SITE_KEY, "equipment_id", "period"],
        )
        self._metrics = KeyedTable(
            spark, f"{folder}/metrics", SAME_DAY_METRICS_SCHEMA, METRICS_KEY
        )

    def start(
        self,
        logs: DataFrame,
        sensors: DataFrame,
        weather: DataFrame,
        config: StreamConfig,
    ) -> StreamingQuery:
        """Start the streaming query over `logs` and `sensors`; `weather` is a static table."""
        aggregates = (
            logs.unionByName(valid_readings(sensors), allowMissingColumns=True)
            .groupBy(*SITE_DAY_KEY, "mine_id", "equipment_id")
            .agg(
                total_tons().alias("tons"),
                F.sum("quality_grade").alias("grade_sum"),
                count("quality_grade").alias("grades"),
                count("*").alias("readings"),
                count_if(has_status(ACTIVE)).alias("active"),
                total_fuel().alias("fuel_total"),
            )
            .withColumn("period", lit(config.period))
        )
        return config.for_each_batch(
            aggregates, lambda updates, _: self._revise(updates, weather)
        )

    def read(self) -> DataFrame:
        return self._metrics.read()

    def _revise(self, updates: DataFrame, weather: DataFrame) -> None:
        with staging(self._metrics.spark) as stage:
            updates = stage(updates)
            for table in (self._mines, self._machines):
                table.upsert(
                    updates.dropna(subset=table.keys).select(*table.schema.names)
                )
            mines, machines, weather = (
                filter_by_keys(df, updates, DAY_SITE_KEY)
                for df in (self._mines.read(), self._machines.read(), weather)
            )
            mines = mines.groupBy(*MINE_DAY_KEY).agg(
                F.sum("tons").alias("tons"),
                safe_divide(F.sum("grade_sum"), F.sum("grades")).alias(
                    "average_quality_grade"
                ),
            )
            machines = machines.groupBy(*MACHINE_DAY_KEY).agg(
                percent(F.sum("active"), F.sum("readings")).alias(
                    "equipment_utilization"
                ),
                F.sum("fuel_total").alias("fuel_total"),
            )
            self._metrics.upsert(
                with_fleet_and_rainfall(mines, machines, weather).select(
                    *same_day_columns()
                )
            )
