"""Completeness and late-arrival checks for the source data, by site and date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    lead,
    lit,
    posexplode,
    row_number,
    sequence,
    when,
)

from pithead.functions.measures import arrival_delay_days, is_rainy, total_fuel
from pithead.plans.daily import known_weather, machine_days, mine_days
from pithead.schemas import SITE_DAY_KEY

# A day's metrics are computed on the next day, so readings delayed by at least this many days miss the run.
LATE_AFTER_DAYS = 2


def compute_daily_coverage(
    logs: DataFrame, readings: DataFrame, weather: DataFrame
) -> DataFrame:
    """Summarize log, reading and weather coverage for every site-day present in any source."""
    rainfall = col("precipitation_sum")
    weather_status = (
        when(rainfall.isNull(), "unknown")
        .when(is_rainy(rainfall), "rain")
        .otherwise("dry")
    )
    log_counts = mine_days(logs).select(
        *SITE_DAY_KEY, "log_count", lit(1).alias("mine_count")
    )
    reading_counts = machine_days(readings).select(
        *SITE_DAY_KEY, "reading_count", lit(1).alias("machine_count")
    )
    count_columns = ["log_count", "mine_count", "reading_count", "machine_count"]
    return (
        log_counts.unionByName(reading_counts, allowMissingColumns=True)
        .groupBy(*SITE_DAY_KEY)
        .agg(*[F.sum(name).alias(name) for name in count_columns])
        .join(
            known_weather(weather).select(
                *SITE_DAY_KEY, weather_status.alias("weather")
            ),
            SITE_DAY_KEY,
            "full",
        )
        .fillna({**dict.fromkeys(count_columns, 0), "weather": "absent"})
    )


def find_missing_rainfall_ranges(logs: DataFrame, weather: DataFrame) -> DataFrame:
    """Find contiguous date ranges with missing rainfall between each site's first and last log.

    The result has the columns that `build_weather_requests` expects. Each window partition has one row per date.
    """
    logged_days = logs.select(*SITE_DAY_KEY).distinct()
    site_window = Window.partitionBy("site_id").orderBy("date")
    dates_until_next_log = sequence(
        "date", coalesce(date_sub(lead("date").over(site_window), 1), "date")
    )
    date_spine = logged_days.select(
        "site_id", dates_until_next_log.alias("dates")
    ).select("site_id", posexplode("dates").alias("days_since_log", "date"))
    known_rainfall = known_weather(weather).filter(col("precipitation_sum").isNotNull())
    return (
        date_spine.join(known_rainfall, SITE_DAY_KEY, "left_anti")
        .withColumn("run", date_sub("date", row_number().over(site_window)))
        .groupBy("site_id", "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").cast("int").alias("day_count"),
            count_if(col("days_since_log") == 0).cast("int").alias("logged_days"),
        )
        .drop("run")
    )


def find_days_with_late_readings(
    readings: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Find the site-days whose metrics are stale because of late-arriving readings."""
    delay = arrival_delay_days()
    is_late = delay >= late_after_days
    return (
        readings.groupBy(*SITE_DAY_KEY)
        .agg(
            count("*").alias("reading_count"),
            count_if(is_late).alias("late_count"),
            total_fuel(is_late).alias("late_fuel"),
            F.max(delay).alias("max_delay_days"),
            F.max("received_at").alias("complete_at"),
        )
        .filter(col("late_count") > 0)
    )
