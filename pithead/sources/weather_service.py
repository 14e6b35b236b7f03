"""Fetch each site's daily temperature and rainfall from a weather service.

A service is any function that adds `http_status` and `body` to a DataFrame of requests, with a null status
if no response was received. Two are provided: one over HTTP, and one that replays recorded responses.
"""

import datetime
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from http.client import HTTPException

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, when
from pyspark.sql.types import StructType

from pithead.functions.clock import date_literal
from pithead.functions.parsing import format_iso_date
from pithead.operators.ranking import latest_per_key
from pithead.sources.weather_json import request_error
from pithead.storage import materialize

WeatherService = Callable[[DataFrame], DataFrame]

# Default start date and query string template for weather requests.
WEATHER_START = datetime.date(2025, 5, 12)
REQUEST_FORMAT = "latitude=%s&longitude=%s&daily=temperature_2m_mean,precipitation_sum&timezone=%s&start_date=%s&end_date=%s"

RETRYABLE_STATUSES = (None, 429, 500, 502, 503, 504)

_RANGE_KEY = ["site_id", "start_date", "end_date"]


def get_log_date_ranges(
    logs: DataFrame, start: datetime.date | None = WEATHER_START
) -> DataFrame:
    """Return each site's date range, from `start` (or its earliest log date if None) to its latest log date."""
    start_date = F.min("date") if start is None else date_literal(start)
    return logs.groupBy("site_id").agg(
        start_date.alias("start_date"), F.max("date").alias("end_date")
    )


def build_weather_requests(date_ranges: DataFrame, sites: DataFrame) -> DataFrame:
    """Build the `request` query string for each date range of a known site."""
    request = format_string(
        REQUEST_FORMAT,
        col("latitude").cast("decimal(7,4)").cast("string"),
        col("longitude").cast("decimal(7,4)").cast("string"),
        "timezone",
        format_iso_date(col("start_date")),
        format_iso_date(col("end_date")),
    )
    return date_ranges.join(sites, "site_id").select(
        *_RANGE_KEY, request.alias("request")
    )


def fetch_responses(requests: DataFrame, service: WeatherService) -> DataFrame:
    """Send the requests and return each with its `body` or its `error`.

    Responses are materialized so that downstream actions and executor loss never resend the requests.
    """
    error = request_error(col("http_status"))
    responses = service(requests).select(
        *requests.columns,
        when(error.isNull(), col("body")).alias("body"),
        error.alias("error"),
    )
    return materialize(responses, "weather-answers")


def recorded_service(responses: DataFrame) -> WeatherService:
    """Create a service that replays the latest recorded response per site and date range, even if it failed."""
    recorded = responses.select(*_RANGE_KEY, "response_id", "http_status", "body")
    latest = latest_per_key(recorded, _RANGE_KEY, ["response_id"]).drop("response_id")
    return lambda requests: requests.join(latest, _RANGE_KEY, "left")


def http_service(
    endpoint: str,
    *,
    tasks: int = 8,
    connections_per_task: int = 4,
    max_attempts: int = 3,
    timeout_seconds: float = 30,
    backoff_seconds: float = 1,
    open_url: Callable = urllib.request.urlopen,
) -> WeatherService:
    """Create a service that sends up to `tasks * connections_per_task` concurrent GET requests from the executors."""

    def http_get(url: str) -> tuple[int | None, str | None]:
        try:
            with open_url(url, timeout=timeout_seconds) as response:
                return response.status, response.read().decode(errors="replace")
        except urllib.error.HTTPError as error:
            return error.code, None
        except (OSError, HTTPException):
            return None, None

    def fetch_with_retries(request: str) -> tuple[int | None, str | None]:
        url = f"{endpoint}?{urllib.parse.quote(request, safe='=&,/')}"
        status, body = http_get(url)
        for retry in range(max_attempts - 1):
            if status not in RETRYABLE_STATUSES:
                break
            time.sleep(backoff_seconds * 2**retry)
            status, body = http_get(url)
        return status, body

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(connections_per_task) as pool:
            for batch in batches:
                responses = list(pool.map(fetch_with_retries, batch["request"]))
                yield batch.assign(
                    http_status=pd.array(
                        [status for status, _ in responses], dtype="Int32"
                    ),
                    body=[body for _, body in responses],
                )

    def service(requests: DataFrame) -> DataFrame:
        schema = (
            StructType([*requests.schema])
            .add("http_status", "integer")
            .add("body", "string")
        )
        return requests.repartition(tasks, "request").mapInPandas(
            fetch_partition, schema
        )

    return service
