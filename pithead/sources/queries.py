"""Queries that run the weather sources on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from pithead.sources.sql_dump import parse_accepted_dump_rows
from pithead.sources.tables import read_table, read_tables
from pithead.sources.weather_json import daily_weather_from_responses
from pithead.sources.weather_service import (
    fetch_responses,
    get_log_date_ranges,
    recorded_service,
    build_weather_requests,
)


def fetch_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weather request and its recorded response or error for each site with logs in the dumps."""
    dumps_df, sites_df, responses_df = read_tables(
        spark, folder, "dump_files", "sites", "weather_responses"
    )
    return fetch_responses(
        build_weather_requests(
            get_log_date_ranges(parse_accepted_dump_rows(dumps_df)), sites_df
        ),
        recorded_service(responses_df),
    )


def scan_weather_json(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per dated entry in the valid weather responses."""
    return daily_weather_from_responses(read_table(spark, folder, "weather_responses"))
