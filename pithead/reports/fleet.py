"""Fuel and utilization reports. The `readings` argument is the output of `valid_readings`."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    when,
    zeroifnull,
)

from pithead.functions.clock import month_start
from pithead.functions.measures import (
    ACTIVE,
    IDLE,
    has_status,
    percent,
    safe_divide,
    total_fuel,
    total_tons,
)
from pithead.operators.joins import skew_aware_join
from pithead.operators.medians import exact_median
from pithead.operators.ranking import top_n_per_key
from pithead.plans.daily import mine_days, with_rainfall
from pithead.schemas import MACHINE_KEY, MINE_DAY_KEY, SITE_DAY_KEY
from pithead.storage import materialize


def working_fuel(readings: DataFrame) -> DataFrame:
    """Return the active readings with non-null fuel consumption."""
    return readings.filter(
        (col("status") == ACTIVE) & col("fuel_consumption").isNotNull()
    )


def site_scorecard(
    logs: DataFrame, readings: DataFrame, weather: DataFrame
) -> DataFrame:
    """Compute monthly metrics per site. Fuel and utilization only cover days that have both logs and readings."""
    daily_production = logs.groupBy(*SITE_DAY_KEY).agg(total_tons().alias("day_tons"))
    daily_usage = readings.groupBy(*SITE_DAY_KEY).agg(
        count("*").alias("readings"),
        count_if(has_status(ACTIVE)).alias("active"),
        total_fuel().alias("fuel"),
    )
    matched_tons = when(col("readings").isNotNull(), col("day_tons"))
    return (
        with_rainfall(daily_production.join(daily_usage, SITE_DAY_KEY, "left"), weather)
        .groupBy("site_id", month_start())
        .agg(
            count("*").cast("int").alias("logged_days"),
            count("readings").cast("int").alias("matched_days"),
            F.sum("day_tons").cast("double").alias("tons"),
            safe_divide(F.sum("fuel"), F.sum(matched_tons)).alias("fuel_per_ton"),
            percent(F.sum("active"), F.sum("readings")).alias("utilization"),
            F.sum("rainfall_mm").alias("rainfall_mm"),
        )
    )


def allocated_fuel(logs: DataFrame, readings: DataFrame) -> DataFrame:
    """Allocate each site's daily fleet fuel to its mines in proportion to their tons, so the result is additive.

    Fuel is split evenly on days with no tonnage. On days with no logs, it is assigned to a null `mine_id`.
    """
    site_fuel = readings.groupBy(*SITE_DAY_KEY).agg(total_fuel().alias("fleet_fuel"))
    mine_tons = mine_days(logs).select(*MINE_DAY_KEY, "tons")
    site_totals = mine_tons.groupBy(*SITE_DAY_KEY).agg(
        F.sum("tons").alias("site_tons"), count("*").alias("mine_count")
    )
    share = coalesce(
        safe_divide(col("tons"), col("site_tons")), 1 / col("mine_count"), lit(1.0)
    )
    return (
        site_fuel.join(site_totals, SITE_DAY_KEY, "left")
        .join(mine_tons, SITE_DAY_KEY, "left")
        .select(
            *MINE_DAY_KEY,
            col("tons").cast("double"),
            (col("fleet_fuel") * share).alias("allocated_fuel"),
        )
    )


def top_machines_by_idle_fuel(readings: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the `top_n` machines by idle fuel consumption for each month."""
    machine_months = readings.groupBy(month_start(), *MACHINE_KEY).agg(
        F.round(total_fuel(has_status(IDLE)), 2).alias("idle_fuel"),
        F.round(total_fuel(), 2).alias("total_fuel"),
    )
    with_idle_fuel = machine_months.filter(col("idle_fuel") > 0)
    return top_n_per_key(
        with_idle_fuel, ["month_start"], [desc("idle_fuel"), *MACHINE_KEY], top_n
    ).select("month_start", "place", *MACHINE_KEY, "idle_fuel", "total_fuel")


def find_fuel_anomalies(readings: DataFrame, factor: int = 3) -> DataFrame:
    """Find active readings with fuel above `median * factor` or below `median / factor`, using per-machine medians."""
    active_readings = materialize(
        working_fuel(readings).select(*MACHINE_KEY, "reading_time", "fuel_consumption"),
        "working-fuel",
    )
    fuel = col("fuel_consumption")
    median = col("median_fuel")
    medians = exact_median(active_readings, MACHINE_KEY, "fuel_consumption").select(
        *MACHINE_KEY, col("median").alias("median_fuel")
    )
    # Add the row index so that salting also distributes exact duplicates across partitions.
    indexed_readings = active_readings.withColumn(
        "position", col("_metadata.row_index")
    )
    return (
        skew_aware_join(indexed_readings, medians.filter(median > 0), MACHINE_KEY)
        .drop("position")
        .withColumn(
            "direction",
            when(fuel > median * factor, "high").when(fuel < median / factor, "low"),
        )
        .filter(col("direction").isNotNull())
    )


def estimated_fuel(readings: DataFrame) -> DataFrame:
    """Return the machine-days with missing fuel values, and their totals after imputation.

    Missing values are imputed with the machine's mean for the same status, falling back to its overall mean and
    then to 0. Both windows run over daily aggregates, so each window partition has one row per date.
    """

    def mean_fuel_by(*keys: str) -> Column:
        window = Window.partitionBy(*keys)
        return safe_divide(
            F.sum("known_fuel").over(window), F.sum("known_count").over(window)
        )

    missing_count = col("missing_count")
    status_mean = col("status_mean")
    fallback_estimate = when(
        col("left_over") > 0, col("left_over") * mean_fuel_by(*MACHINE_KEY)
    )
    return (
        readings.groupBy(*MACHINE_KEY, "status", "date")
        .agg(
            total_fuel().alias("known_fuel"),
            count("fuel_consumption").alias("known_count"),
            count_if(col("fuel_consumption").isNull()).alias("missing_count"),
        )
        .withColumn("status_mean", mean_fuel_by(*MACHINE_KEY, "status"))
        .groupBy(*MACHINE_KEY, "date")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("known_fuel", "known_count", "missing_count")
            ],
            F.sum(when(missing_count > 0, missing_count * status_mean)).alias(
                "from_status"
            ),
            F.sum(when(status_mean.isNull(), missing_count)).alias("left_over"),
        )
        .withColumn(
            "estimated_fuel",
            col("known_fuel")
            + zeroifnull("from_status")
            + zeroifnull(fallback_estimate),
        )
        .filter(missing_count > 0)
        .select(*MACHINE_KEY, "date", "missing_count", "known_fuel", "estimated_fuel")
    )
