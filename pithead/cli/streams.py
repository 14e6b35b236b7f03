"""CLI commands for running streaming jobs."""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pithead.session import build_session
from pithead.sources.tables import read_table
from pithead.streaming.deduplication import DeduplicatedReadings
from pithead.streaming.fleet import (
    FleetStatus,
    SensorFileIngest,
    SlidingWindowFuelUsage,
)
from pithead.streaming.metrics import LiveMetrics
from pithead.streaming.production import CorrectedProduction, DumpIngest
from pithead.streaming.runner import StreamConfig, stream_table
from pithead.streaming.silences import SensorGaps

# Job name -> (job class, streaming sources, static lookup tables).
JOBS = {
    "sensor-files": (SensorFileIngest, ["sensor_files"], []),
    "dumps": (DumpIngest, ["dump_files"], []),
    "metrics": (
        LiveMetrics,
        ["production_logs", "equipment_sensors"],
        ["weather_daily"],
    ),
    "corrections": (CorrectedProduction, ["log_changes"], ["mines"]),
    "unique-readings": (DeduplicatedReadings, ["equipment_sensors"], []),
    "fleet-board": (FleetStatus, ["equipment_sensors"], []),
    "sliding-fuel": (SlidingWindowFuelUsage, ["equipment_sensors"], []),
    "silences": (SensorGaps, ["equipment_sensors"], []),
}


def add_commands(
    add_parser: Callable[..., argparse.ArgumentParser],
    output_parser: argparse.ArgumentParser,
) -> None:
    subparsers = add_parser(
        "stream", help="keep a result current from files as they land"
    ).add_subparsers(required=True)
    for name, (job_class, source_names, lookup_names) in JOBS.items():
        parser = subparsers.add_parser(
            name, parents=[output_parser], help=job_class.__doc__.splitlines()[0]
        )
        for source in source_names:
            parser.add_argument(
                source, help=f"the folder in which {source.replace('_', ' ')} land"
            )
        if lookup_names:
            parser.add_argument(
                "tables", help="the folder that holds the stored <table>.parquet"
            )
        parser.add_argument(
            "state", help="the folder in which the job keeps its checkpoint and tables"
        )
        parser.add_argument(
            "--interval",
            help="such as '1 minute', to keep running instead of stopping when done",
        )
        parser.add_argument(
            "--period",
            default=StreamConfig.period,
            help="a new name for each new set of landing folders",
        )
        parser.set_defaults(command=_run_stream_job, job=name)


def _run_stream_job(given: argparse.Namespace) -> DataFrame:
    spark = build_session()
    job_class, source_names, lookup_names = JOBS[given.job]
    job = job_class(spark, f"{given.state}/result")
    if isinstance(job, CorrectedProduction):
        job.seed(read_table(spark, given.tables, "production_logs"))
    sources = [
        _resolve_source(spark, getattr(given, name), name) for name in source_names
    ]
    lookup_dfs = [read_table(spark, given.tables, name) for name in lookup_names]
    stream_config = StreamConfig(
        f"{given.state}/checkpoint", given.interval, given.period
    )
    job.start(*sources, *lookup_dfs, stream_config).awaitTermination()
    return job.read()


def _resolve_source(spark: SparkSession, folder: str, name: str) -> DataFrame | str:
    """Return the directory path for a raw file source, or a streaming DataFrame for a Parquet source."""
    return folder if name.endswith("_files") else stream_table(spark, folder, name)
