"""CLI commands for backfilling and incrementally updating the daily metrics history."""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame

from pithead.plans.backfill import backfill_metrics, backfill_table
from pithead.plans.daily import valid_readings
from pithead.plans.history import ProductionHistory
from pithead.plans.queries import METRIC_INPUTS, metrics_incremental_refresh
from pithead.schemas import TABLE_SCHEMAS
from pithead.session import build_session
from pithead.sources.deliveries import SourceFiles
from pithead.sources.tables import read_tables


def add_commands(
    add_parser: Callable[..., argparse.ArgumentParser],
    output_parser: argparse.ArgumentParser,
) -> None:
    for name, command, help_text in (
        (
            "backfill",
            _run_backfill,
            "load the months of daily metrics that are missing; resumes after a stop",
        ),
        ("refresh", _run_refresh, "apply the log corrections to stored daily metrics"),
        (
            "history",
            _run_history,
            "start a history, to which `deliveries` adds, from stored tables",
        ),
    ):
        parser = add_parser(name, parents=[output_parser], help=help_text)
        parser.add_argument("tables", help="the folder that holds <table>.parquet")
        parser.add_argument(
            "state", help="the folder in which the job keeps its tables from run to run"
        )
        parser.set_defaults(command=command)

    parser = add_parser(
        "deliveries",
        parents=[output_parser],
        help="fold new files and weather into a history",
    )
    parser.add_argument("dumps", help="the folder of this run's SQL dumps")
    parser.add_argument("sensors", help="the folder of this run's sensor files")
    parser.add_argument(
        "responses", help="a Parquet table of this run's weather responses"
    )
    parser.add_argument("state", help="the folder of the history")
    parser.set_defaults(command=_run_deliveries)


def _run_backfill(given: argparse.Namespace) -> DataFrame:
    table = backfill_table(build_session(), given.state)
    logs_df, sensors_df, weather_df = read_tables(
        table.spark, given.tables, *METRIC_INPUTS
    )
    backfill_metrics(table, logs_df, valid_readings(sensors_df), weather_df)
    return table.read()


def _run_refresh(given: argparse.Namespace) -> DataFrame:
    return metrics_incremental_refresh(build_session(), given.tables, given.state)


def _run_history(given: argparse.Namespace) -> DataFrame:
    spark = build_session()
    history = ProductionHistory(spark, given.state)
    history.load_tables(*read_tables(spark, given.tables, *METRIC_INPUTS))
    return history.metrics.read()


def _run_deliveries(given: argparse.Namespace) -> DataFrame:
    spark = build_session()
    history = ProductionHistory(spark, given.state)
    responses_df = spark.read.schema(TABLE_SCHEMAS["weather_responses"]).parquet(
        given.responses
    )
    history.load_deliveries(
        SourceFiles(spark, given.dumps), SourceFiles(spark, given.sensors), responses_df
    )
    return history.metrics.read()
