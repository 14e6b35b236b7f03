"""Check that a job parses each weather response once and reuses it for outages, metrics and row counts."""

from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, udf

from pithead.plans.etl import JobSettings, WeatherSource, run_daily_job
from pithead.sinks.warehouse import create_scratch_database
from pithead.sources.weather_service import recorded_service
from tests.builders import (
    LOG_INSERT,
    SENSOR_HEADER,
    assert_rows,
    write_source_file,
    make_df,
    make_weather_body,
)


def test_daily_job_parses_each_response_once(spark, tmp_path, monkeypatch):
    parse_count = spark.sparkContext.accumulator(0)
    original_from_json = from_json

    @udf("string")
    def count_calls(text):
        parse_count.add(1)
        return text

    monkeypatch.setattr(
        F,
        "from_json",
        lambda column, *args: original_from_json(count_calls(column), *args),
    )
    response = (
        1,
        1,
        "2025-05-12",
        "2025-05-12",
        200,
        make_weather_body(["2025-05-12"], [20.0], [3.5]),
    )
    service = recorded_service(make_df(spark, "weather_responses", [response]))
    settings = JobSettings(
        WeatherSource(make_df(spark, "sites", [(1, "2", "117", "UTC")]), service)
    )
    dump_folder = write_source_file(
        tmp_path / "dumps", 1, 1, LOG_INSERT + "('2025-05-12', 1, 'Day', 10, 4.0);"
    )
    table_name = f"{create_scratch_database(spark)}.metrics"
    run_daily_job(
        spark,
        dump_folder,
        write_source_file(tmp_path / "sensors", 1, 2, SENSOR_HEADER),
        table_name,
        settings,
    )
    assert_rows(spark.table(table_name).select("rainfall_mm"), [(3.5,)])
    assert parse_count.value == 1
