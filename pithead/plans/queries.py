"""Entry points that run the metrics and batch jobs on a folder of input tables.

Jobs that maintain a table create a new one in scratch space and return its stored contents.
"""

from pyspark.sql import DataFrame, SparkSession

from pithead.plans import merges
from pithead.plans.corrections import apply_corrections, build_batch_report, log_table
from pithead.plans.daily import machine_days, mine_days, valid_readings
from pithead.plans.etl import WeatherSource, build_run_report
from pithead.plans.metrics import detail_metrics, compute_fuel_ratios, metrics_from_raw
from pithead.plans.refresh import CorrectedMetrics
from pithead.sources.sensor_csv import parse_sensor_files
from pithead.sources.sql_dump import MINES, parse_accepted_dump_rows, parse_dumps
from pithead.sources.tables import read_table, read_tables
from pithead.sources.weather_json import daily_weather_from_responses
from pithead.sources.weather_service import recorded_service
from pithead.storage import create_scratch_folder

METRIC_INPUTS = ("production_logs", "equipment_sensors", "weather_daily")


def production_metrics_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Compute production, quality, utilization, fuel per ton, rainfall and weather impact per mine and day."""
    return metrics_from_raw(*read_tables(spark, folder, *METRIC_INPUTS))


def production_metrics_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Compute metrics for every combination of mine, machine and fuel ratio within each site-day."""
    logs, sensors, weather = read_tables(spark, folder, *METRIC_INPUTS)
    return detail_metrics(
        mine_days(logs), machine_days(valid_readings(sensors)), weather
    )


def machine_daily_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute reading count, utilization and total fuel per machine and day."""
    return machine_days(valid_readings(read_table(spark, folder, "equipment_sensors")))


def fuel_efficiency_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Compute fuel per ton for every mine-machine pair with the same site and date."""
    logs, sensors = read_tables(spark, folder, "production_logs", "equipment_sensors")
    return compute_fuel_ratios(mine_days(logs), machine_days(valid_readings(sensors)))


def etl_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many rows the detail job would read and write for each site that delivered a dump."""
    dumps, sensors, sites, responses = read_tables(
        spark, folder, "dump_files", "sensor_files", "sites", "weather_responses"
    )
    weather = WeatherSource(sites, recorded_service(responses))
    return build_run_report(
        dumps, parse_dumps(dumps), parse_sensor_files(sensors), weather
    )


def metrics_incremental_refresh(
    spark: SparkSession, folder: str, state: str | None = None
) -> DataFrame:
    """Apply log corrections and return the refreshed daily metrics. The `state` folder persists them across runs."""
    logs, sensors, weather, changes, mines = read_tables(
        spark, folder, *METRIC_INPUTS, "log_changes", "mines"
    )
    job = CorrectedMetrics(spark, state or create_scratch_folder(spark, "refresh"))
    job.seed(logs, valid_readings(sensors), weather)
    job.refresh(changes, mines)
    return job.metrics.read()


def upsert_production_logs(
    spark: SparkSession, folder: str, state: str | None = None
) -> DataFrame:
    """Upsert all valid correction batches and return the stored shift logs.

    The `state` folder persists the logs and rejected batches across runs.
    """
    logs, changes, mines = read_tables(
        spark, folder, "production_logs", "log_changes", "mines"
    )
    table = log_table(spark, state or create_scratch_folder(spark, "logs")).seeded(logs)
    apply_corrections(table, changes, mines)
    return table.read()


def upsert_batch_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each correction batch's outcome and the number of logs it inserts and replaces."""
    return build_batch_report(
        *read_tables(spark, folder, "production_logs", "log_changes", "mines")
    )


def merge_dumps_into_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert logs from the SQL dumps and return the updated shift history."""
    logs, dumps = read_tables(spark, folder, "production_logs", "dump_files")
    history = merges.open_shift_history(create_scratch_folder(spark, "shifts"), logs)
    merges.merge_dumped_logs(history, parse_accepted_dump_rows(dumps))
    return history.read()


def upsert_mines_from_dumps(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert new and changed mines from the SQL dumps and return the updated mines table."""
    mines, dumps = read_tables(spark, folder, "mines", "dump_files")
    table = merges.open_mines_table(create_scratch_folder(spark, "mines"), mines)
    merges.merge_dumped_mines(table, parse_accepted_dump_rows(dumps, MINES))
    return table.read()


def upsert_weather_history(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert weather from the recorded responses and return the updated weather history."""
    weather, responses = read_tables(
        spark, folder, "weather_daily", "weather_responses"
    )
    history = merges.open_weather_history(
        create_scratch_folder(spark, "weather"), weather
    )
    merges.merge_fetched_weather(history, daily_weather_from_responses(responses))
    return history.read()
