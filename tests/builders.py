"""Test helpers for building small typed inputs and collecting results as plain Python values."""

import datetime
import json
import re
from collections import Counter
from decimal import Decimal
from pathlib import Path

import pyarrow as pa

from pithead.schemas import TABLE_SCHEMAS

LOG_INSERT = "INSERT INTO production_logs (date, mine_id, shift, tons_extracted, quality_grade) VALUES "
SENSOR_HEADER = "timestamp,equipment_id,status,fuel_consumption\n"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(schema, rows):
    """Build an Arrow table. `schema` is DDL or an input table name; dates, timestamps and decimals may be strings."""
    fields = re.findall(
        r"(\w+) (\w+)(?:\((\d+),(\d+)\))?", TABLE_SCHEMAS.get(schema, schema)
    )
    columns = {}
    for index, (name, data_type, precision, scale) in enumerate(fields):
        values = [row[index] for row in rows]
        if data_type in ("decimal", "date", "timestamp_ntz"):
            strings = pa.array(
                [None if value is None else str(value) for value in values], pa.string()
            )
            columns[name] = strings.cast(
                _ARROW_TYPES.get(data_type) or pa.decimal128(int(precision), int(scale))
            )
        else:
            columns[name] = pa.array(values, _ARROW_TYPES[data_type])
    return pa.table(columns)


def make_df(spark, schema, rows):
    return spark.createDataFrame(
        make_arrow_table(schema, rows), TABLE_SCHEMAS.get(schema, schema)
    )


def make_files_df(spark, *contents):
    """Build a DataFrame of source files for site 1, with file IDs starting at 1."""
    return make_df(
        spark,
        "dump_files",
        [(file_id, 1, "file", text) for file_id, text in enumerate(contents, 1)],
    )


def write_source_file(folder, site_id, file_id, content, name="file.txt"):
    Path(folder).mkdir(parents=True, exist_ok=True)
    Path(folder, f"site{site_id}-file{file_id}-{name}").write_bytes(
        (content or "").encode()
    )
    return str(folder)


def make_weather_body(days, temperatures, rainfalls):
    return json.dumps(
        {
            "daily": {
                "time": days,
                "temperature_2m_mean": temperatures,
                "precipitation_sum": rainfalls,
            }
        }
    )


def collect_tuples(df):
    """Collect `df` as tuples, with dates and timestamps as strings and numbers rounded to six decimal places."""

    def normalize(value):
        if isinstance(value, datetime.date):
            return str(value)
        return round(float(value), 6) if isinstance(value, float | Decimal) else value

    return [tuple(map(normalize, row)) for row in df.collect()]


def assert_rows(df, expected):
    """Assert that `collect_tuples(df)` returns exactly the expected rows, in any order."""
    assert Counter(collect_tuples(df)) == Counter(expected)
