"""The commands that set up the warehouse and load it from raw files."""

import argparse
import datetime
import json
from collections.abc import Callable
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from pithead.plans.etl import JobSettings, WeatherSource, run_daily_job, run_detail_job
from pithead.schemas import TABLE_SCHEMAS
from pithead.session import build_session
from pithead.sinks.warehouse import (
    create_database,
    get_daily_metrics_table,
    set_up_warehouse,
)
from pithead.sources.database import Database
from pithead.sources.weather_service import (
    WEATHER_START,
    http_service,
    recorded_service,
)

# Default site when no sites table is provided: (id, latitude, longitude, time zone).
SINGLE_SITE = (1, Decimal("2.0167"), Decimal("117.3"), "Asia/Jakarta")


def add_commands(
    add_parser: Callable[..., argparse.ArgumentParser],
    output_parser: argparse.ArgumentParser,
) -> None:
    setup_parser = add_parser(
        "setup", help="create the warehouse database and its tables if absent"
    )
    setup_parser.add_argument("database")
    setup_parser.add_argument("--location", help="the database's folder")
    setup_parser.set_defaults(
        command=lambda given: set_up_warehouse(
            build_session(), given.database, given.location
        )
    )

    for name, job, help_text in (
        ("daily", run_daily_job, "upsert one row of metrics per mine and day"),
        (
            "detail",
            run_detail_job,
            "append the metrics for every mine, machine and fuel ratio",
        ),
    ):
        job_parser = add_parser(name, help=help_text)
        _add_job_arguments(job_parser)
        job_parser.set_defaults(command=_run_job, job=job)

    export_parser = add_parser(
        "export", parents=[output_parser], help="read the daily job's warehouse table"
    )
    export_parser.add_argument("table")
    export_parser.set_defaults(command=_run_export)


def _add_job_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("dumps", help="an SQL dump of shift logs, or a folder of them")
    parser.add_argument(
        "sensors", help="a CSV file of sensor readings, or a folder of them"
    )
    parser.add_argument("table", help="the table to load, such as mining.metrics")
    parser.add_argument(
        "--timestamp-format",
        help="a Spark pattern, if sensor times are not in ISO form",
    )
    parser.add_argument(
        "--problems",
        help="the folder for the lists of rejected files and weather outages",
    )

    sites_group = parser.add_argument_group(
        "sites", "Name a list of sites, or describe the single site of all files."
    )
    sites_group.add_argument("--sites", help="a Parquet table of sites")
    for option, default in zip(
        ("--site-id", "--latitude", "--longitude", "--timezone"),
        SINGLE_SITE,
        strict=True,
    ):
        sites_group.add_argument(
            option, type=type(default), default=default, help="default: %(default)s"
        )

    weather_group = parser.add_argument_group("weather")
    service_group = weather_group.add_mutually_exclusive_group(required=True)
    service_group.add_argument(
        "--weather-url", help="the endpoint of the weather service"
    )
    service_group.add_argument(
        "--weather-responses",
        help="a Parquet table of recorded responses to use instead",
    )
    weather_group.add_argument(
        "--weather-start",
        type=lambda text: (
            None if text == "first-log" else datetime.date.fromisoformat(text)
        ),
        default=WEATHER_START,
        help="the first date to ask for, or 'first-log' for each site's own; default: %(default)s",
    )

    database_group = parser.add_argument_group(
        "database", "Load a relational database instead of the warehouse."
    )
    database_group.add_argument("--jdbc-url")
    database_group.add_argument(
        "--jdbc-properties",
        type=Path,
        help="a JSON file of options such as user and password",
    )


def _run_job(given: argparse.Namespace) -> None:
    spark = build_session()
    if given.weather_url:
        service = http_service(given.weather_url)
    else:
        service = recorded_service(spark.read.parquet(given.weather_responses))
    settings = JobSettings(
        WeatherSource(_load_sites(spark, given), service, given.weather_start),
        site_id=None if given.sites else given.site_id,
        timestamp_format=given.timestamp_format,
        database=_build_database_config(given),
        problem_folder=given.problems,
    )
    if settings.database is None:
        _ensure_database(spark, given.table)
    print(given.job(spark, given.dumps, given.sensors, given.table, settings))


def _load_sites(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    if given.sites:
        return spark.read.parquet(given.sites)
    return spark.createDataFrame(
        [(given.site_id, given.latitude, given.longitude, given.timezone)],
        TABLE_SCHEMAS["sites"],
    )


def _build_database_config(given: argparse.Namespace) -> Database | None:
    if given.jdbc_url is None:
        return None
    return Database(
        given.jdbc_url,
        json.loads(given.jdbc_properties.read_text()) if given.jdbc_properties else {},
    )


def _run_export(given: argparse.Namespace) -> DataFrame:
    spark = build_session()
    _ensure_database(spark, given.table)
    table = get_daily_metrics_table(spark, given.table)
    if table.version().number == 0:
        raise SystemExit(f"The daily job has not written {given.table}")
    return table.read()


def _ensure_database(spark: SparkSession, table: str) -> None:
    """Create the database for a qualified table name if it does not exist.

    A catalog without a metastore starts empty, even if the database directory already exists.
    """
    if database := table.rpartition(".")[0]:
        create_database(spark, database)
