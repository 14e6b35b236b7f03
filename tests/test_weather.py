"""Tests for weather ingestion. All responses, including corrupted ones, are synthetic; no test uses the network."""

import contextlib
import types
import urllib.error
import uuid

from pithead.quality.coverage import find_missing_rainfall_ranges
from pithead.sources.weather_json import parse_daily_weather, with_entries
from pithead.sources.weather_service import (
    fetch_responses,
    http_service,
    get_log_date_ranges,
    recorded_service,
    build_weather_requests,
)
from tests.builders import assert_rows, make_df, collect_tuples, make_weather_body

VALID_BODY = make_weather_body(["2025-05-12"], [26.5], [3])
SITES = [(1, "-0.5", "117.3", "Etc/GMT+7"), (2, "0", "0", "UTC"), (3, "1", "1", "UTC")]


def make_requests_df(spark):
    logs = make_df(
        spark,
        "site_id bigint, date date",
        [(site_id, "2025-05-20") for site_id in (1, 2, 3, 4)],
    )
    return build_weather_requests(
        get_log_date_ranges(logs), make_df(spark, "sites", SITES)
    )


def test_response_bodies_are_strictly_validated(spark):
    expected = {
        VALID_BODY: "ok",
        '{"a": 1, "a": 2,\n' + VALID_BODY[1:] + "\n": "ok",
        "{}": "empty",
        '{"daily": {"time": null}}': "empty",
        VALID_BODY.replace("daily", "Daily"): "empty",
        make_weather_body(["2025-05-12"], [], [1]): "ragged",
        make_weather_body(["2025-05-12"], None, [1]): "ragged",
        None: "malformed",
        "null": "malformed",
        f"[{VALID_BODY}]": "malformed",
        VALID_BODY[:-1]: "malformed",
        VALID_BODY + "}": "malformed",
        VALID_BODY + '],"end":true}': "malformed",
        VALID_BODY + '],"x":[1': "malformed",
        VALID_BODY + ',{"seal":"0"}]}': "malformed",
        '{}],"values":[{},' + VALID_BODY: "malformed",
        VALID_BODY + ', "more": 1': "malformed",
        VALID_BODY.replace('"', "'"): "malformed",
        VALID_BODY.replace("26.5", "NaN"): "malformed",
        VALID_BODY.replace("26.5", '"26.5"'): "malformed",
        VALID_BODY.replace("26.5", "true"): "malformed",
        VALID_BODY.replace('"2025-05-12"', "20250512"): "malformed",
        '{"daily": []}': "malformed",
    }
    bodies = make_df(
        spark, "text string, body string", [(body, body) for body in expected]
    )
    assert (
        dict(collect_tuples(with_entries(bodies).select("text", "outcome"))) == expected
    )


def test_entry_numbers_are_preserved_when_invalid_dates_are_dropped(spark):
    body = make_weather_body(
        [None, "2025-02-30", "2025-05-12", "2025-05-12"],
        [1, 2, None, 4e0],
        [1, 2, 0.5, None],
    )
    daily_weather = parse_daily_weather(make_df(spark, "body string", [(body,)]))
    assert collect_tuples(
        daily_weather.select(
            "entry_no", "date", "temperature_2m_mean", "precipitation_sum"
        )
    ) == [
        (3, "2025-05-12", None, 0.5),
        (4, "2025-05-12", 4, None),
    ]


def test_date_range_can_start_at_earliest_log(spark):
    logs = make_df(
        spark, "site_id bigint, date date", [(1, "2025-01-02"), (1, "2025-01-09")]
    )
    assert collect_tuples(get_log_date_ranges(logs)) == [
        (1, "2025-05-12", "2025-01-09")
    ]
    assert collect_tuples(get_log_date_ranges(logs, start=None)) == [
        (1, "2025-01-02", "2025-01-09")
    ]


def test_builds_requests_for_missing_rainfall_ranges(spark):
    logs = make_df(
        spark, "site_id bigint, date date", [(1, "2025-01-01"), (1, "2025-01-04")]
    )
    gaps = find_missing_rainfall_ranges(
        logs, make_df(spark, "weather_daily", [(1, "2025-01-01", None, 0.0)])
    )
    assert build_weather_requests(
        gaps, make_df(spark, "sites", SITES)
    ).first().request == (
        "latitude=-0.5000&longitude=117.3000&daily=temperature_2m_mean,precipitation_sum"
        "&timezone=Etc/GMT+7&start_date=2025-01-02&end_date=2025-01-04"
    )


def test_recorded_service_returns_latest_response_including_errors(spark):
    date_range = ("2025-05-12", "2025-05-20")
    recorded = [
        (1, 1, *date_range, 200, VALID_BODY),
        (2, 1, *date_range, 500, VALID_BODY),
        (3, 2, *date_range, 200, "anything"),
    ]
    responses = fetch_responses(
        make_requests_df(spark),
        recorded_service(make_df(spark, "weather_responses", recorded)),
    )
    assert_rows(
        responses.select("site_id", "body", "error"),
        [(1, None, "http_error"), (2, "anything", None), (3, None, "no_answer")],
    )


def test_http_service_retries_timeouts_and_records_failures_without_refetching(
    spark, tmp_path
):
    def fake_open_url(url, timeout):
        outcome = (
            "good"
            if "GMT" in url
            else "refused" if "latitude=0.0000" in url else "silent"
        )
        (tmp_path / f"{outcome}-{uuid.uuid4()}").touch()
        if outcome == "refused":
            raise urllib.error.HTTPError(url, 404, "not found", None, None)
        if outcome == "silent":
            raise TimeoutError
        return contextlib.nullcontext(
            types.SimpleNamespace(status=200, read=url.encode)
        )

    service = http_service(
        "https://weather.invalid/daily",
        tasks=2,
        backoff_seconds=0,
        open_url=fake_open_url,
    )
    responses = fetch_responses(make_requests_df(spark), service)

    assert_rows(
        responses.select("site_id", "error"),
        [(1, None), (2, "http_error"), (3, "no_answer")],
    )
    assert "&timezone=Etc/GMT%2B7&" in responses.filter("site_id = 1").first().body
    calls = sorted(path.name.split("-")[0] for path in tmp_path.iterdir())
    assert calls == ["good", "refused", "silent", "silent", "silent"]
