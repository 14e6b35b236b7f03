"""Individual steps of the metrics job, each runnable on a folder of input tables.

Use them to debug unexpected values. Each step applies the same expressions and operators as the job.
"""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, count, lit, zeroifnull

from pithead.functions import measures
from pithead.functions.parsing import format_iso_date, require_date
from pithead.plans import daily, metrics
from pithead.plans.queries import (
    METRIC_INPUTS,
    fuel_efficiency_pairs,
    machine_daily_usage,
    production_metrics_daily,
    production_metrics_detail,
)
from pithead.schemas import (
    MACHINE_KEY,
    MACHINE_DAY_KEY,
    METRICS_KEY,
    MINE_DAY_KEY,
    SITE_DAY_KEY,
)
from pithead.sinks.layouts import read_in_stored_order, write_sorted
from pithead.sources.sql_dump import parse_accepted_dump_rows
from pithead.sources.tables import read_table
from pithead.sources.weather_json import (
    MEASURES,
    filter_successful_responses,
    parse_daily_weather,
    parse_weather_entries,
    with_entries,
)
from pithead.sources.weather_service import get_log_date_ranges
from pithead.storage import create_scratch_folder


def parse_timestamp_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reading's raw timestamp and its parsed wall-clock time, which is null for invalid input."""
    return _read_typed_readings(spark, folder).select(
        *MACHINE_KEY, "timestamp", "reading_time"
    )


def drop_invalid_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the readings that have a valid timestamp."""
    readings = _read_typed_readings(spark, folder).filter(
        col("reading_time").isNotNull()
    )
    return readings.select(*MACHINE_KEY, "reading_time", "status", "fuel_consumption")


def timestamp_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the wall-clock date of each valid reading."""
    return _read_valid_readings(spark, folder).select(
        *MACHINE_KEY, "reading_time", "date"
    )


def parse_date_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each log's date from a date or string column. An invalid yyyy-MM-dd string fails the query."""
    logs = spark.read.parquet(f"{folder}/production_logs.parquet")
    return logs.select(
        "log_id",
        "site_id",
        "mine_id",
        require_date(col("date").cast("string")).alias("date"),
    )


def clamp_negative_tons(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shift logs with negative tons clamped to 0."""
    return read_table(spark, folder, "production_logs").withColumn(
        "tons_extracted", measures.clamped_tons()
    )


def weather_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weather request date range for each site that has logs in the dumps."""
    return get_log_date_ranges(
        parse_accepted_dump_rows(read_table(spark, folder, "dump_files"))
    )


def format_date(spark: SparkSession, folder: str) -> DataFrame:
    """Format each weather request date range as ISO date strings."""
    formatted_dates = {
        name: format_iso_date(col(name)) for name in ("start_date", "end_date")
    }
    return weather_date_range(spark, folder).withColumns(formatted_dates)


def reject_ragged_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weather responses whose three arrays have equal length, with that length as `entry_count`."""
    valid_responses = with_entries(_read_successful_responses(spark, folder)).filter(
        col("outcome").isin("ok", "empty")
    )
    return valid_responses.select(
        "response_id", "site_id", zeroifnull(array_size("entries")).alias("entry_count")
    )


def parse_date_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Return each weather entry's raw time and its parsed date, which is null for invalid input."""
    return parse_weather_entries(_read_successful_responses(spark, folder)).select(
        "response_id", "entry_no", "time", "date"
    )


def drop_null_weather_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weather entries that have a non-null date."""
    return parse_daily_weather(_read_successful_responses(spark, folder)).select(
        *SITE_DAY_KEY, *MEASURES
    )


def select_rename_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Project the weather data to `rainfall_mm`, the only measure the metrics use."""
    return daily.daily_rainfall(read_table(spark, folder, "weather_daily"))


def total_production_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the clamped tons per mine and day."""
    return _read_mine_days(spark, folder).select(*MINE_DAY_KEY, daily.published_tons())


def average_quality_grade(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the unweighted mean grade per mine and day."""
    return _read_mine_days(spark, folder).select(*MINE_DAY_KEY, "average_quality_grade")


def equipment_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the percentage of active readings per machine and day."""
    return machine_daily_usage(spark, folder).select(
        *MACHINE_DAY_KEY, "equipment_utilization"
    )


def fuel_total_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the fuel consumption per machine and day."""
    return machine_daily_usage(spark, folder).select(*MACHINE_DAY_KEY, "fuel_total")


def join_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily tons with the mean grade. Both come from one aggregation, so no join is needed."""
    return _read_mine_days(spark, folder).select(
        *MINE_DAY_KEY, daily.published_tons(), "average_quality_grade"
    )


def join_fuel_tons(spark: SparkSession, folder: str) -> DataFrame:
    """Join each machine's fuel to each mine's tons on site and date."""
    return fuel_efficiency_pairs(spark, folder).drop("fuel_efficiency")


def fuel_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Return each site-day's fuel ratios without the machine and mine IDs, as used by the detail metrics."""
    return fuel_efficiency_pairs(spark, folder).select(*SITE_DAY_KEY, "fuel_efficiency")


def join_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Left join each mine-day to the utilization of every machine at its site."""
    return metrics.join_mine_and_machine_days(
        join_quality(spark, folder), equipment_utilization(spark, folder), "left"
    )


def join_fuel_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Return the detail metrics without weather: `join_utilization` rows repeated for each fuel ratio of the day."""
    return production_metrics_detail(spark, folder).drop(
        "rainfall_mm", "weather_impact"
    )


def join_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Join daily tons to the site's weather, leaving missing weather null."""
    return daily.with_weather(
        total_production_daily(spark, folder),
        read_table(spark, folder, "weather_daily"),
    )


def fill_missing_rainfall(spark: SparkSession, folder: str) -> DataFrame:
    """Join daily tons to the site's rainfall, filling missing rainfall with 0."""
    return daily.with_rainfall(
        total_production_daily(spark, folder),
        read_table(spark, folder, "weather_daily"),
    )


def rolling_mean_over_detail_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean tons over each site's last three detail rows. The window spans machines, mines and days."""
    machine_usage = machine_daily_usage(spark, folder)
    weather = read_table(spark, folder, "weather_daily")
    details = metrics.detail_rows(
        _read_mine_days(spark, folder), machine_usage, weather
    )
    return details.select(
        *MINE_DAY_KEY,
        "equipment_id",
        "fuel_efficiency",
        daily.published_tons(),
        "baseline_tons",
    )


def rolling_mean_per_mine(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean tons over each mine's last three logged days."""
    mine_days = metrics.with_mine_baseline(_read_mine_days(spark, folder))
    return mine_days.select(*MINE_DAY_KEY, daily.published_tons(), "baseline_tons")


def weather_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return each mine-day's weather impact with its inputs: tons, baseline and rainfall."""
    weather = read_table(spark, folder, "weather_daily")
    mine_days = daily.with_rainfall(
        metrics.with_mine_baseline(_read_mine_days(spark, folder)), weather
    )
    impact = measures.weather_impact(col("baseline_tons")).alias("weather_impact")
    return mine_days.select(
        *MINE_DAY_KEY, daily.published_tons(), "baseline_tons", "rainfall_mm", impact
    )


def sort_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Sort the daily metrics by date, breaking ties by mine and site, and add a 1-based `position`."""
    output_path = f"{create_scratch_folder(spark, 'sorted-metrics')}/metrics"
    write_sorted(production_metrics_daily(spark, folder), output_path, METRICS_KEY)
    return (
        read_in_stored_order(spark, output_path, METRICS_KEY)
        .withColumnRenamed("row_no", "position")
        .orderBy("position")
    )


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in each input table and in the resulting daily metrics."""
    tables = {name: read_table(spark, folder, name) for name in METRIC_INPUTS}
    tables["daily_metrics"] = _read_mine_days(spark, folder)
    counts = [
        df.select(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    ]
    return functools.reduce(DataFrame.union, counts)


def _read_mine_days(spark: SparkSession, folder: str) -> DataFrame:
    return daily.mine_days(read_table(spark, folder, "production_logs"))


def _read_typed_readings(spark: SparkSession, folder: str) -> DataFrame:
    return daily.normalize_readings(read_table(spark, folder, "equipment_sensors"))


def _read_valid_readings(spark: SparkSession, folder: str) -> DataFrame:
    return daily.valid_readings(read_table(spark, folder, "equipment_sensors"))


def _read_successful_responses(spark: SparkSession, folder: str) -> DataFrame:
    return filter_successful_responses(read_table(spark, folder, "weather_responses"))
