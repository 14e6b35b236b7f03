"""Daily aggregates used by all metrics and reports.

Raw rows are partially aggregated map-side, so even a heavily skewed machine or mine key contributes only
one row per day and task to the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from pithead.functions.measures import (
    DEFAULT_RULES,
    MetricRules,
    mean_grade,
    total_fuel,
    total_tons,
    utilization,
)
from pithead.functions.parsing import nan_to_null, parse_timestamp
from pithead.operators.frames import with_column_evaluated_once
from pithead.schemas import MACHINE_DAY_KEY, MINE_DAY_KEY, SITE_DAY_KEY

DAILY_PRODUCTION_SCHEMA = (
    "site_id bigint, date date, mine_id bigint, log_count bigint, "
    "total_production_daily double, average_quality_grade double"
)
SITE_CONDITIONS_SCHEMA = "site_id bigint, date date, equipment_utilization double, fuel_total double, rainfall_mm double"


def normalize_readings(sensors: DataFrame) -> DataFrame:
    """Add wall-clock `reading_time` and `date` (null if unparseable) and replace NaN fuel values with null."""
    parsed_readings = with_column_evaluated_once(
        sensors, "reading_time", parse_timestamp(col("timestamp"))
    )
    return parsed_readings.withColumns(
        {
            "date": col("reading_time").cast("date"),
            "fuel_consumption": nan_to_null("fuel_consumption"),
        }
    )


def valid_readings(sensors: DataFrame) -> DataFrame:
    """Return normalized readings with an `equipment_id` and a valid timestamp. Duplicates are retained."""
    readings_with_id = sensors.filter(col("equipment_id").isNotNull())
    return normalize_readings(readings_with_id).filter(col("reading_time").isNotNull())


def known_weather(weather: DataFrame) -> DataFrame:
    """Select daily weather (one row per site and date), replacing NaN with null."""
    return weather.select(
        *SITE_DAY_KEY,
        nan_to_null("temperature_2m_mean"),
        nan_to_null("precipitation_sum")
    )


def mine_days(logs: DataFrame, also_by: Sequence[str] = ()) -> DataFrame:
    """Aggregate logs by mine and date into `log_count`, exact clamped `tons` and `average_quality_grade`."""
    return logs.groupBy(*MINE_DAY_KEY, *also_by).agg(
        count("*").alias("log_count"),
        total_tons().alias("tons"),
        mean_grade().alias("average_quality_grade"),
    )


def daily_production(logs: DataFrame) -> DataFrame:
    """Return the `mine_days` aggregates in the published `DAILY_PRODUCTION_SCHEMA`."""
    return mine_days(logs).select(
        *MINE_DAY_KEY, "log_count", published_tons(), "average_quality_grade"
    )


def published_tons() -> Column:
    """Cast a mine-day's exact `tons` to double, aliased as `total_production_daily`."""
    return col("tons").cast("double").alias("total_production_daily")


def machine_days(
    readings: DataFrame, rules: MetricRules = DEFAULT_RULES, also_by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate normalized readings by machine and date into a reading count, utilization and total fuel."""
    return readings.groupBy(*MACHINE_DAY_KEY, *also_by).agg(
        count("*").alias("reading_count"),
        utilization(rules).alias("equipment_utilization"),
        total_fuel().alias("fuel_total"),
    )


def aggregate_fleet_days(machines: DataFrame) -> DataFrame:
    """Roll up machine-days by site and date into unweighted mean utilization and total fleet fuel."""
    return machines.groupBy(*SITE_DAY_KEY).agg(
        avg("equipment_utilization").alias("equipment_utilization"),
        F.sum("fuel_total").alias("fuel_total"),
    )


def with_weather(daily_df: DataFrame, weather: DataFrame) -> DataFrame:
    """Left join temperature and precipitation on site and date, leaving missing values null."""
    return daily_df.join(known_weather(weather), SITE_DAY_KEY, "left")


def daily_rainfall(weather: DataFrame) -> DataFrame:
    """Return `rainfall_mm` per site and date, leaving missing values null."""
    return known_weather(weather).select(
        *SITE_DAY_KEY, col("precipitation_sum").alias("rainfall_mm")
    )


def with_rainfall(daily_df: DataFrame, weather: DataFrame) -> DataFrame:
    """Add `rainfall_mm` for metric calculations, filling missing values with 0."""
    return daily_df.join(daily_rainfall(weather), SITE_DAY_KEY, "left").fillna(
        0.0, ["rainfall_mm"]
    )


def build_site_conditions(machines: DataFrame, weather: DataFrame) -> DataFrame:
    """Join the metrics' fleet and rainfall inputs into `SITE_CONDITIONS_SCHEMA`, leaving missing values null."""
    return aggregate_fleet_days(machines).join(
        daily_rainfall(weather), SITE_DAY_KEY, "full"
    )
