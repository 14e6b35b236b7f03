"""Parse daily weather from the weather service's JSON responses.

A response looks like `{"daily": {"time": [...], "temperature_2m_mean": [...], "precipitation_sum": [...]}}`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    coalesce,
    col,
    exists,
    format_string,
    from_json,
    get,
    lit,
    md5,
    nullif,
    posexplode,
    schema_of_variant,
    size,
    struct,
    try_variant_get,
    when,
)

from pithead.functions.parsing import is_full_match, parse_date
from pithead.operators.frames import with_column_evaluated_once

MEASURES = ["temperature_2m_mean", "precipitation_sum"]

# Read the arrays as variants because typed arrays would accept a number as a date and "NaN" as a number.
# Wrap the body in an envelope because the parser ignores trailing content after the first complete value. The body
# must be the only value between two `seal` sentinels, which it cannot forge because they contain its own hash.
_DAILY_SCHEMA = (
    "struct<time: variant, temperature_2m_mean: variant, precipitation_sum: variant>"
)
_ENVELOPE_SCHEMA = (
    f"values array<struct<daily: {_DAILY_SCHEMA}, seal: string>>, unparsed string"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}
_NUMBER_TYPES = r"BIGINT|DOUBLE|DECIMAL\(\d+,\d+\)"


def request_error(http_status: Column) -> Column:
    """Return 'no_answer' or 'http_error' for a failed request, otherwise null."""
    return when(http_status.isNull(), "no_answer").when(
        http_status >= 400, "http_error"
    )


def with_entries(responses: DataFrame) -> DataFrame:
    """Replace `body` with its parse `outcome` (malformed, ragged, empty or ok) and, if ok, its zipped `entries`.

    Already parsed responses are returned unchanged, so a job can materialize them and parse each body only once.
    """
    if "body" not in responses.columns:
        return responses
    body_hash = md5("body")
    envelope = format_string(
        '{"values":[{"seal":"%1$s"},%2$s,{"seal":"%1$s"}]}', body_hash, "body"
    )
    start_sentinel, payload, end_sentinel = (
        get("_json.values", index) for index in range(3)
    )
    daily = payload["daily"]
    is_well_formed = (
        (start_sentinel["seal"] == body_hash)
        & (end_sentinel["seal"] == start_sentinel["seal"])
        & col("_json.unparsed").isNull()
        & (array_size("_json.values") == 3)
        & payload.isNotNull()
        & _is_array_of(daily["time"], "STRING")
        & _is_array_of(daily["temperature_2m_mean"], _NUMBER_TYPES)
        & _is_array_of(daily["precipitation_sum"], _NUMBER_TYPES)
    )
    arrays = struct(
        _as_array(daily["time"], "string").alias("time"),
        *[_as_array(daily[name], "double").alias(name) for name in MEASURES],
    )
    days, temperatures, rainfalls = (
        col("_arrays")[name].alias(name) for name in ("time", *MEASURES)
    )
    outcome = (
        when(col("_arrays").isNull(), "malformed")
        .when(
            (size(days) != size(temperatures)) | (size(days) != size(rainfalls)),
            "ragged",
        )
        .when(size(days) == 0, "empty")
        .otherwise("ok")
    )
    parsed = with_column_evaluated_once(
        responses, "_json", from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
    )
    parsed = with_column_evaluated_once(parsed, "_arrays", when(is_well_formed, arrays))
    return parsed.withColumns(
        {
            "outcome": outcome,
            "entries": when(outcome == "ok", arrays_zip(days, temperatures, rainfalls)),
        }
    ).drop("body", "_json", "_arrays")


def find_unusable_responses(responses: DataFrame) -> DataFrame:
    """Return responses with no usable weather data, replacing `body` and `error` with a `reason`."""
    has_dates = exists("entries", lambda entry: parse_date(entry["time"]).isNotNull())
    reason = coalesce(
        "error", nullif("outcome", lit("ok")), when(~has_dates, "no_dates")
    )
    classified = (
        with_entries(responses)
        .withColumn("reason", reason)
        .drop("error", "outcome", "entries")
    )
    return classified.filter(col("reason").isNotNull())


def parse_weather_entries(responses: DataFrame) -> DataFrame:
    """Explode valid bodies into one row per entry, numbered by `entry_no`. `date` is null if `time` is invalid."""
    passthrough_columns = [
        name for name in responses.columns if name not in ("body", "outcome", "entries")
    ]
    entries = with_entries(responses).select(
        *passthrough_columns, posexplode("entries")
    )
    flattened = entries.select(
        *passthrough_columns, (col("pos") + 1).alias("entry_no"), "col.*"
    )
    return with_column_evaluated_once(flattened, "date", parse_date(col("time")))


def parse_daily_weather(responses: DataFrame) -> DataFrame:
    """Return weather entries with a valid date. Duplicate dates are preserved."""
    return parse_weather_entries(responses).filter(col("date").isNotNull()).drop("time")


def filter_successful_responses(responses: DataFrame) -> DataFrame:
    """Return the `response_id`, `site_id` and `body` of successful recorded responses."""
    return responses.filter(request_error(col("http_status")).isNull()).select(
        "response_id", "site_id", "body"
    )


def daily_weather_from_responses(responses: DataFrame) -> DataFrame:
    """Extract daily weather from recorded responses."""
    return parse_daily_weather(filter_successful_responses(responses)).select(
        "response_id", "entry_no", "site_id", "date", *MEASURES
    )


def _is_array_of(variant: Column, type_pattern: str) -> Column:
    return variant.isNull() | is_full_match(
        schema_of_variant(variant), rf"VOID|ARRAY<(?:VOID|{type_pattern})>"
    )


def _as_array(variant: Column, element_type: str) -> Column:
    array_type = f"array<{element_type}>"
    return coalesce(try_variant_get(variant, "$", array_type), array().cast(array_type))
