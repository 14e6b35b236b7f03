"""Tests for CLI commands on stored tables and streams. See test_etl.py for the commands that load raw files."""

import shutil
from pathlib import Path

import pytest

from pithead import cli
from pithead.plain_sql import load_sql
from tests.builders import SENSOR_HEADER, write_source_file, collect_tuples
from tests.comparison import assert_same_table, run_sql


@pytest.fixture
def result_of(spark, tmp_path):
    def run_command(*args):
        cli.main([*map(str, args), "--output", str(tmp_path / "output")])
        return spark.read.parquet(str(tmp_path / "output"))

    return run_command


def test_lists_and_shows_named_queries(spark, odd_folder, capsys):
    cli.main(["list"])
    assert "The first five shift logs of every site." in capsys.readouterr().out
    cli.main(["query", "preview_rows", odd_folder])
    assert "|row_no|" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        ("backfill", "production_metrics_daily"),
        ("refresh", "metrics_incremental_refresh"),
    ],
)
def test_backfill_and_refresh_persist_tables_in_state_folder(
    result_of, odd_folder, tmp_path, command, expected
):
    metrics_df = result_of(command, odd_folder, tmp_path / "state")
    assert_same_table(
        metrics_df.drop("run_no"), run_sql(load_sql(expected), odd_folder)
    )
    assert list((tmp_path / "state").rglob("*.parquet"))


def test_stream_ingests_raw_sensor_files(result_of, tmp_path):
    landing_folder = write_source_file(
        tmp_path / "landing", 1, 1, SENSOR_HEADER + "2025-05-01 08:00:00,A,active,2"
    )
    usage_df = result_of("stream", "sensor-files", landing_folder, tmp_path / "state")
    assert collect_tuples(usage_df) == [(1, "2025-05-01", "A", 1, 100, 2)]


def test_corrections_stream_bootstraps_from_stored_logs(
    result_of, odd_folder, tmp_path
):
    (tmp_path / "landing").mkdir()
    shutil.copy(Path(odd_folder, "log_changes.parquet"), tmp_path / "landing")
    totals_df = result_of(
        "stream", "corrections", tmp_path / "landing", odd_folder, tmp_path / "state"
    ).drop("log_count")
    assert_same_table(
        totals_df,
        run_sql(load_sql("metrics_incremental_refresh"), odd_folder).select(
            totals_df.columns
        ),
    )
