"""End-to-end tests for the ETL jobs, from source files to stored tables. The corrupted files are synthetic."""

import dataclasses
import types
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from pithead import cli
from pithead.plans.etl import JobSettings, WeatherSource, run_daily_job, run_detail_job
from pithead.sinks.warehouse import (
    create_table,
    get_daily_metrics_table,
    create_scratch_database,
)
from pithead.sources.tables import read_tables
from pithead.sources.weather_service import recorded_service
from tests import worked_example
from tests.builders import (
    LOG_INSERT,
    SENSOR_HEADER,
    assert_rows,
    write_source_file,
    make_df,
    collect_tuples,
    make_weather_body,
)
from tests.odd_tables import write_tables

DUMP = "\n".join(
    LOG_INSERT + "('{}', {}, '{}', {}, {});".format(*log) for log in worked_example.LOGS
)
SENSOR_FILE = SENSOR_HEADER + "\n".join(
    ",".join(map(str, reading)) for reading in worked_example.READINGS
)


@pytest.fixture
def run(spark, tmp_path):
    """Write the worked example as source files, plus one malformed SQL dump and one malformed sensor file."""
    superseded_weather = ("2025-05-12", 0.0, 99.0)
    body = make_weather_body(
        *zip(superseded_weather, *worked_example.WEATHER, strict=True)
    )
    tables = {
        "sites": [(1, "2", "117", "UTC")],
        "weather_responses": [(1, 1, "2025-05-12", "2025-05-14", 200, body)],
    }
    sites_df, responses_df = read_tables(spark, write_tables(tmp_path, tables), *tables)
    write_source_file(tmp_path / "dumps", 1, 2, DUMP + LOG_INSERT + "(1);")
    write_source_file(
        tmp_path / "sensors", 1, 4, SENSOR_FILE.replace("status", "state")
    )
    return types.SimpleNamespace(
        dumps=write_source_file(tmp_path / "dumps", 1, 1, DUMP),
        sensors=write_source_file(tmp_path / "sensors", 1, 3, SENSOR_FILE),
        table=f"{create_scratch_database(spark)}.metrics",
        settings=JobSettings(WeatherSource(sites_df, recorded_service(responses_df))),
    )


def with_service(settings, service):
    return JobSettings(WeatherSource(settings.weather.sites, service))


def test_detail_job_appends_rows_and_returns_summary(spark, run):
    summary = run_detail_job(spark, run.dumps, run.sensors, run.table, run.settings)
    assert_rows(spark.table(run.table), worked_example.EXPECTED_DETAIL_METRICS)
    assert (
        summary.log_rows,
        summary.sensor_rows,
        summary.weather_rows,
        summary.output_rows,
    ) == (6, 9, 4, 18)
    assert_rows(
        summary.rejected_files.select("file_id", "reason"),
        [(2, "bad tuple"), (4, "header lacks status")],
    )

    run_detail_job(spark, run.dumps, run.sensors, run.table, run.settings)
    assert_rows(spark.table(run.table), worked_example.EXPECTED_DETAIL_METRICS * 2)


def test_daily_job_is_idempotent(spark, run):
    for _ in range(2):
        assert (
            run_daily_job(
                spark, run.dumps, run.sensors, run.table, run.settings
            ).output_rows
            == 4
        )
        assert_rows(
            get_daily_metrics_table(spark, run.table).read(),
            worked_example.EXPECTED_DAILY_METRICS,
        )
        assert_rows(spark.table(run.table), worked_example.EXPECTED_DAILY_METRICS)
        assert get_daily_metrics_table(spark, run.table).version().number == 1


def test_persists_all_rejected_files_and_weather_outages(spark, run, tmp_path):
    for site in range(25):
        write_source_file(tmp_path / "many", site, site, DUMP)
        write_source_file(tmp_path / "many", site, 100 + site, LOG_INSERT + "(1);")
    sites_df = make_df(
        spark, "sites", [(site, "2", "117", "UTC") for site in range(24)]
    )
    invalid_date_body = make_weather_body(["?"], [1], [1])
    responses_df = make_df(
        spark,
        "weather_responses",
        [(1, 0, "2025-05-12", "2025-05-14", 200, invalid_date_body)],
    )
    settings = JobSettings(
        WeatherSource(sites_df, recorded_service(responses_df)),
        problem_folder=str(tmp_path / "problems"),
    )
    summary = run_daily_job(
        spark, str(tmp_path / "many"), run.sensors, run.table, settings
    )

    rejected_df = spark.read.parquet(f"{settings.problem_folder}/rejected_files")
    outages_df = spark.read.parquet(f"{settings.problem_folder}/weather_outages")
    assert_rows(
        rejected_df.select("file_id"), [(4,), *((100 + site,) for site in range(25))]
    )
    expected_outages = [
        (0, "no_dates"),
        *((site, "no_answer") for site in range(1, 24)),
        (24, "unknown_site"),
    ]
    assert_rows(outages_df.select("site_id", "reason"), expected_outages)
    assert_rows(summary.weather_outages.select("site_id", "reason"), expected_outages)


def test_detail_output_is_sorted_by_date_and_mine_across_files(spark, run):
    run_detail_job(spark, run.dumps, run.sensors, run.table, run.settings)
    file_tables = [
        pq.read_table(path).select(["date", "mine_id"])
        for path in sorted(spark.table(run.table).inputFiles())
    ]
    sort_keys = [
        tuple(row.values()) for table in file_tables for row in table.to_pylist()
    ]
    assert sort_keys == sorted(sort_keys)


def test_setup_and_daily_job_populate_dashboard_table(spark, run, tmp_path):
    table = "dashboards.daily_production_metrics"
    responses_path = str(tmp_path / "weather_responses.parquet")
    for _ in range(2):
        cli.main(["setup", "dashboards", "--location", str(tmp_path / "the warehouse")])
        cli.main(
            [
                "daily",
                run.dumps,
                run.sensors,
                table,
                "--weather-responses",
                responses_path,
            ]
        )
    spark.sql(f"DROP VIEW {table}")
    cli.main(["setup", "dashboards"])
    published_df = spark.newSession().sql(f"SELECT * FROM {table}")
    assert [dtype for _, dtype in published_df.dtypes] == [
        "bigint",
        "date",
        "bigint",
        "double",
    ] + ["float"] * 4
    assert_rows(
        published_df, [row[:-1] for row in worked_example.EXPECTED_DAILY_METRICS]
    )


def test_weather_outage_defaults_to_zero_rainfall_and_is_logged(spark, run, caplog):
    unavailable_service = recorded_service(make_df(spark, "weather_responses", []))
    summary = run_daily_job(
        spark,
        run.dumps,
        run.sensors,
        run.table,
        with_service(run.settings, unavailable_service),
    )
    assert summary.weather_rows == 0
    assert (
        collect_tuples(
            get_daily_metrics_table(spark, run.table)
            .read()
            .select("rainfall_mm", "weather_impact")
        )
        == [(0, 0)] * 4
    )
    assert "no_answer" in caplog.text


def test_skips_weather_fetch_and_write_when_logs_are_empty(spark, run, tmp_path):
    dumps_path = write_source_file(
        tmp_path / "bare", 1, 1, "CREATE TABLE production_logs (a INT);"
    )
    settings = with_service(
        run.settings, lambda _: pytest.fail("The weather service was asked")
    )
    assert (
        run_detail_job(spark, dumps_path, run.sensors, run.table, settings).output_rows
        == 0
    )
    assert not spark.catalog.tableExists(run.table)


def test_raises_on_missing_paths_and_schema_mismatch(spark, run):
    for paths in (
        (f"{run.dumps}/absent", run.sensors),
        (run.dumps, f"{run.sensors}/absent"),
    ):
        with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
            run_detail_job(spark, *paths, run.table, run.settings)
    create_table(spark, run.table, "date date, mine_id bigint")
    with pytest.raises(ValueError, match="do not match"):
        run_detail_job(spark, run.dumps, run.sensors, run.table, run.settings)


def test_cli_loads_single_site_from_unpartitioned_files(spark, run, tmp_path, capsys):
    (tmp_path / "logs.sql").write_text(DUMP)
    (tmp_path / "fleet.csv").write_text(SENSOR_FILE.replace("2025-05-", "5/2025/"))
    cli.main(
        [
            "daily",
            str(tmp_path / "logs.sql"),
            str(tmp_path / "fleet.csv"),
            "from_shell.metrics",
        ]
        + ["--weather-responses", str(tmp_path / "weather_responses.parquet")]
        + ["--timestamp-format", "M/yyyy/dd HH:mm:ss"]
    )
    assert "output_rows=4" in capsys.readouterr().out
    cli.main(["export", "from_shell.metrics", "--output", str(tmp_path / "exported")])
    assert_rows(
        spark.read.parquet(str(tmp_path / "exported")),
        worked_example.EXPECTED_DAILY_METRICS,
    )
