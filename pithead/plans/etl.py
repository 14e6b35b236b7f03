"""Production ETL jobs that build a metrics table from SQL dumps, sensor CSVs and weather API responses.

Each raw file is parsed once, directly into daily aggregates. The metrics, row counts and list of
rejected files are all derived from those aggregates.
"""

import datetime
import logging
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull
from pyspark.sql.types import StructType

from pithead.functions.measures import DEFAULT_RULES, MetricRules
from pithead.functions.parsing import to_iso_timestamp
from pithead.operators.frames import empty_dataframe
from pithead.operators.ranking import latest_per_key
from pithead.plans.daily import machine_days, mine_days, normalize_readings
from pithead.plans.metrics import (
    detail_metrics,
    detail_rows_per_mine,
    same_day_columns,
    with_fleet_and_rainfall,
)
from pithead.plans.revision import changed_metrics, revise_metrics
from pithead.schemas import DAILY_METRICS_SCHEMA, METRICS_KEY, SITE_DAY_KEY
from pithead.session import small_file_packing
from pithead.sinks.database import (
    DatabaseTable,
    append_to_database,
    create_database_table,
    upsert_into_database,
)
from pithead.sinks.keyed_table import DELETED_COLUMN
from pithead.sinks.problems import write_issues
from pithead.sinks.warehouse import (
    append_rows,
    get_daily_metrics_table,
    get_table_location,
)
from pithead.sources.database import Database, read_query
from pithead.sources.deliveries import (
    SourceFiles,
    accepted_rows,
    rejected_files,
    write_rejected_files,
)
from pithead.sources.sensor_csv import read_sensor_files
from pithead.sources.sql_dump import read_dumps
from pithead.sources.weather_json import (
    find_unusable_responses,
    parse_daily_weather,
    with_entries,
)
from pithead.sources.weather_service import (
    WEATHER_START,
    WeatherService,
    fetch_responses,
    get_log_date_ranges,
    build_weather_requests,
)
from pithead.storage import materialize

INPUT_COUNT_COLUMNS = ["log_rows", "sensor_rows", "weather_rows"]
WEATHER_OUTAGES_SCHEMA = "site_id bigint, reason string"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class WeatherSource:
    """Site locations, weather service and start date. If `start` is None, each site's first log date is used."""

    sites: DataFrame
    service: WeatherService
    start: datetime.date | None = WEATHER_START

    def answers_for(self, logs: DataFrame) -> DataFrame:
        """Fetch and persist one response or error for each known site with logs."""
        return fetch_responses(
            build_weather_requests(get_log_date_ranges(logs, self.start), self.sites),
            self.service,
        )


@dataclass(frozen=True)
class JobSettings:
    """Input and output configuration for an ETL job.

    `site_id` applies to files that do not follow the delivery naming convention. `timestamp_format` parses non-ISO
    sensor timestamps. If `database` is set, the job writes to that database instead of the warehouse.
    Each run appends its `rejected_files` and `weather_outages` under `problem_folder`, which defaults to
    `<table>.problems` in the warehouse.
    """

    weather: WeatherSource
    rules: MetricRules = DEFAULT_RULES
    site_id: int | None = None
    timestamp_format: str | None = None
    database: Database | None = None
    problem_folder: str | None = None


@dataclass(frozen=True)
class RunSummary:
    """A run's rejected inputs, and its input and output row counts across sites with logs.

    Sites in `weather_outages` are treated as having zero rainfall.
    """

    rejected_files: DataFrame = field(repr=False)
    weather_outages: DataFrame = field(repr=False)
    log_rows: int = 0
    sensor_rows: int = 0
    weather_rows: int = 0
    output_rows: int = 0


def run_detail_job(
    spark: SparkSession,
    dump_path: str,
    sensor_path: str,
    table: str,
    settings: JobSettings,
) -> RunSummary:
    """Append the detail metrics to a table, creating it if needed. Not idempotent: a rerun appends again."""

    def load(mines: DataFrame, machines: DataFrame, weather: DataFrame) -> None:
        detail_df = detail_metrics(
            mines, machines, weather, settings.rules, in_date_ranges=True
        )
        if settings.database is None:
            append_rows(detail_df, table, in_ranges=True)
        else:
            append_to_database(detail_df, settings.database, table)

    return _run_etl(
        spark, dump_path, sensor_path, table, settings, load, output_count="detail_rows"
    )


def run_daily_job(
    spark: SparkSession,
    dump_path: str,
    sensor_path: str,
    table: str,
    settings: JobSettings,
) -> RunSummary:
    """Atomically upsert the daily metrics into a table, creating it if needed.

    Weather impact uses each mine's earlier stored days and is recomputed for its later stored days. Only
    changed rows are written, so an identical rerun writes none.
    """

    def load(mines: DataFrame, machines: DataFrame, weather: DataFrame) -> None:
        daily_df = with_fleet_and_rainfall(mines, machines, weather).select(
            *same_day_columns()
        )
        if settings.database is None:
            metrics_table = get_daily_metrics_table(spark, table)
            metrics_table.publish()
            revise_metrics(metrics_table, daily_df, settings.rules)
        else:
            target = DatabaseTable.like(
                empty_dataframe(spark, StructType.fromDDL(DAILY_METRICS_SCHEMA)),
                table,
                METRICS_KEY,
            )
            create_database_table(spark, settings.database, target)
            existing_metrics = read_query(
                spark, settings.database, f"SELECT * FROM {table}"
            )
            upsert_into_database(
                changed_metrics(existing_metrics, daily_df, settings.rules).drop(
                    DELETED_COLUMN
                ),
                settings.database,
                target,
            )

    return _run_etl(
        spark, dump_path, sensor_path, table, settings, load, output_count="daily_rows"
    )


def build_run_report(
    source_sites: DataFrame,
    parsed_dumps: DataFrame,
    parsed_sensors: DataFrame,
    weather: WeatherSource,
) -> DataFrame:
    """Report per-site row counts for a dry run of the detail job. Sites without logs are marked 'skipped'."""
    mines = accepted_rows(_stage_logs(parsed_dumps))
    readings = accepted_rows(_stage_readings(parsed_sensors))
    counts = _count_rows_by_site(
        mines, readings, parse_daily_weather(weather.answers_for(mines))
    )
    outcome = when(col("log_rows").isNull(), "skipped").otherwise("loaded")
    return (
        source_sites.select("site_id")
        .distinct()
        .join(counts, "site_id", "left")
        .select(
            "site_id",
            outcome.alias("outcome"),
            *INPUT_COUNT_COLUMNS,
            col("detail_rows").alias("output_rows"),
        )
        .fillna(0)
    )


def _run_etl(
    spark: SparkSession,
    dump_path: str,
    sensor_path: str,
    table: str,
    settings: JobSettings,
    load: Callable[[DataFrame, DataFrame, DataFrame], None],
    output_count: str,
) -> RunSummary:
    dumps, sensor_files = (
        SourceFiles(spark, path, settings.site_id) for path in (dump_path, sensor_path)
    )
    error_folder = settings.problem_folder or _error_output_folder(
        spark, table, settings
    )
    staged_logs = _stage_logs(read_dumps(dumps))
    mines = accepted_rows(staged_logs)
    rejected = rejected_files(staged_logs)
    if mines.isEmpty():
        logger.info("No production logs were found; nothing is fetched or loaded.")
        return RunSummary(
            write_rejected_files(rejected, error_folder),
            empty_dataframe(spark, StructType.fromDDL(WEATHER_OUTAGES_SCHEMA)),
        )

    sensors = read_sensor_files(sensor_files)
    if settings.timestamp_format is not None:
        sensors = sensors.withColumn(
            "timestamp", to_iso_timestamp(col("timestamp"), settings.timestamp_format)
        )
    staged_readings = _stage_readings(sensors, settings.rules)
    readings = accepted_rows(staged_readings)
    rejected = rejected.union(rejected_files(staged_readings))
    rejected = write_rejected_files(rejected, error_folder)
    responses = settings.weather.answers_for(mines).select("site_id", "body", "error")
    responses = materialize(with_entries(responses), "decoded-weather")
    outages = write_issues(
        _find_weather_outages(mines, responses),
        f"{error_folder}/weather_outages",
        "Sites that pass as dry",
    )
    weather_entries = parse_daily_weather(responses.drop("error"))
    load(
        mines,
        _filter_valid_readings(readings),
        latest_per_key(weather_entries, SITE_DAY_KEY, ["entry_no"]),
    )

    totals = (
        _count_rows_by_site(mines, readings, weather_entries)
        .agg(*map(F.sum, [*INPUT_COUNT_COLUMNS, output_count]))
        .first()
    )
    summary = RunSummary(rejected, outages, *totals)
    logger.info("Finished: %s", summary)
    return summary


def _stage_logs(parsed_dumps: DataFrame) -> DataFrame:
    with small_file_packing(parsed_dumps.sparkSession):
        return materialize(mine_days(parsed_dumps, also_by=["rejection"]), "mine-days")


def _stage_readings(
    parsed_sensors: DataFrame, rules: MetricRules = DEFAULT_RULES
) -> DataFrame:
    """Materialize machine-day aggregates, retaining groups with a null date or `equipment_id` for row counts."""
    with small_file_packing(parsed_sensors.sparkSession):
        return materialize(
            machine_days(
                normalize_readings(parsed_sensors), rules, also_by=["rejection"]
            ),
            "machine-days",
        )


def _find_weather_outages(mines: DataFrame, responses: DataFrame) -> DataFrame:
    """Return sites with logs that got an unusable response or were never queried because they are unknown."""
    unknown_sites = (
        mines.select("site_id").join(responses, "site_id", "left_anti").distinct()
    )
    return find_unusable_responses(responses).union(
        unknown_sites.withColumn("reason", lit("unknown_site"))
    )


def _error_output_folder(spark: SparkSession, table: str, settings: JobSettings) -> str:
    """A relational database's schemas are not the warehouse's, so their tables' lists go to its current database."""
    return f"{get_table_location(spark, table if settings.database is None else table.replace('.', '_'))}.problems"


def _filter_valid_readings(readings: DataFrame) -> DataFrame:
    return readings.filter(col("date").isNotNull() & col("equipment_id").isNotNull())


def _count_rows_by_site(
    mines: DataFrame, readings: DataFrame, weather_entries: DataFrame
) -> DataFrame:
    """Count input rows and the resulting `daily_rows` and `detail_rows` for each site with logs."""
    mine_count = col("mine_count")
    machine_count = col("machine_count")
    fleet_sizes = (
        _filter_valid_readings(readings)
        .groupBy(*SITE_DAY_KEY)
        .agg(count("*").alias("machine_count"))
    )
    log_counts = (
        mines.groupBy(*SITE_DAY_KEY)
        .agg(F.sum("log_count").alias("log_rows"), count("*").alias("mine_count"))
        .join(fleet_sizes, SITE_DAY_KEY, "left")
        .withColumn("daily_rows", mine_count)
        .withColumn(
            "detail_rows",
            mine_count * detail_rows_per_mine(mine_count, zeroifnull(machine_count)),
        )
    )
    sensor_counts = readings.select(
        "site_id", col("reading_count").alias("sensor_rows")
    )
    weather_counts = weather_entries.select("site_id", lit(1).alias("weather_rows"))
    return (
        log_counts.unionByName(sensor_counts, allowMissingColumns=True)
        .unionByName(weather_counts, allowMissingColumns=True)
        .groupBy("site_id")
        .agg(
            *[
                zeroifnull(F.sum(name)).alias(name)
                for name in [*INPUT_COUNT_COLUMNS, "daily_rows", "detail_rows"]
            ]
        )
        .filter(col("log_rows") > 0)
    )
