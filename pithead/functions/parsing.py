"""Parse raw strings into dates, TIMESTAMP_NTZ values and numbers.

Spark's casts are too lenient (they accept "2025-1-1", "1f" and "Infinity"), so strings are validated with a regex
before casting. Results are independent of the session time zone and ANSI mode.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    isnan,
    lit,
    raise_error,
    regexp_extract,
    translate,
    trim,
    try_to_timestamp,
    unix_micros,
    when,
)

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_LOCAL_TIMESTAMP = _DATE + r"[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_UTC_OFFSET = r"Z|[+-]\d\d:\d\d"
_INTEGER = r" *+[+-]?\d++ *+"
_NUMBER = r" *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches `pattern`."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp as TIMESTAMP_NTZ, returning null if invalid. A UTC offset is accepted but ignored."""
    without_offset = regexp_extract(
        text, rf"\A *+({_LOCAL_TIMESTAMP})(?:{_UTC_OFFSET})? *+\z", 1
    )
    return (
        when(is_full_match(text, _LOCAL_TIMESTAMP), text)
        .otherwise(without_offset)
        .try_cast("timestamp_ntz")
    )


def to_iso_timestamp(text: Column, pattern: str) -> Column:
    """Rewrite a wall-clock time in a Spark pattern such as "dd/MM/yyyy HH:mm" as ISO text, or null."""
    parsed_as_utc = try_to_timestamp(concat(trim(text), lit(" Z")), lit(f"{pattern} X"))
    since_epoch = expr("INTERVAL '0.000001' SECOND") * unix_micros(parsed_as_utc)
    return (expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch).cast("string")


def parse_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null if invalid."""
    return when(is_full_match(text, _DATE), text.try_cast("date"))


def require_date(text: Column) -> Column:
    """Parse a date like `parse_date`, but fail the job on invalid input. Nulls are preserved."""
    parse_error = raise_error(concat(lit("Not a yyyy-MM-dd date: "), text))
    return when(text.isNotNull(), coalesce(parse_date(text), parse_error))


def format_iso_date(date: Column) -> Column:
    """Format a date as a yyyy-MM-dd string."""
    return date.cast("string")


def is_integer(text: Column) -> Column:
    """Check whether the string consists of ASCII digits, allowing a sign and surrounding spaces."""
    return is_full_match(text, _INTEGER)


def is_number(text: Column) -> Column:
    """Check whether the string is a decimal number, allowing a sign, an exponent and surrounding spaces."""
    return is_full_match(text, _NUMBER)


def parse_number(text: Column) -> Column:
    """Parse a decimal number as a double, returning null if it is invalid or not finite."""
    value = text.try_cast("double")
    return when((F.abs(value) < float("inf")) & is_number(text), value)


def normalized_label(text: Column) -> Column:
    """Normalize a manually entered label by trimming spaces and lowercasing ASCII letters."""
    return translate(trim(text), string.ascii_uppercase, string.ascii_lowercase)


def nan_to_null(column_name: str) -> Column:
    """Replace NaN with null in a double column so that aggregates skip those values."""
    return when(~isnan(column_name), col(column_name)).alias(column_name)
