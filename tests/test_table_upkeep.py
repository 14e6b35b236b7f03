"""Tests for idempotency and crash recovery of corrections, merges, refreshes and backfills."""

import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from pithead.plain_sql import load_sql
from pithead.plans import merges
from pithead.plans.backfill import backfill_metrics, backfill_table
from pithead.plans.corrections import apply_corrections, log_table
from pithead.plans.daily import valid_readings
from pithead.plans.metrics import metrics_from_raw
from pithead.plans.queries import METRIC_INPUTS
from pithead.plans.refresh import CorrectedMetrics
from pithead.sinks.keyed_table import DELETED_COLUMN
from pithead.sources.tables import read_tables
from tests.builders import assert_rows, make_df, collect_tuples
from tests.comparison import assert_same_table, run_sql
from tests.crashes import Crash, crash_at_commit


def test_corrections_are_idempotent_and_report_rejected_batches(
    spark, odd_folder, tmp_path
):
    logs, changes, mines = read_tables(
        spark, odd_folder, "production_logs", "log_changes", "mines"
    )
    table = log_table(spark, str(tmp_path)).seeded(logs)
    apply_corrections(table, changes, mines)
    rejected_batches = apply_corrections(table, changes, mines)
    assert_same_table(
        table.read(), run_sql(load_sql("upsert_production_logs"), odd_folder)
    )
    rejected_sql = f"SELECT batch_id, row_count, bad_rows FROM ({load_sql('upsert_batch_report')}) WHERE bad_rows > 0"
    assert_same_table(rejected_batches, run_sql(rejected_sql, odd_folder))


def test_refresh_writes_only_affected_rows_when_log_changes_mine(spark, tmp_path):
    log_rows = [
        (day, 1, f"2025-01-{day:02}", 1, "Day", day * day, "4.0")
        for day in range(1, 10)
    ]
    logs = make_df(spark, "production_logs", log_rows)
    sensors = make_df(spark, "equipment_sensors", [])
    weather = make_df(
        spark, "weather_daily", [(1, log[2], 25.0, 1.0) for log in log_rows]
    )
    mines = make_df(spark, "mine_id bigint", [(1,), (2,)])
    changes = make_df(
        spark, "log_changes", [(1, 1, 4, 1, "2025-01-04", 2, "Day", "5", "4.0")]
    )
    job = CorrectedMetrics(spark, str(tmp_path))
    metrics, stored_logs = job.metrics, job.logs
    job.seed(logs, valid_readings(sensors), weather)

    job.refresh(changes, mines)

    written_df = spark.read.parquet(
        f"{metrics.folder}/data/{metrics.version().changes[0]}"
    )
    assert_rows(
        written_df.select("date", "mine_id", DELETED_COLUMN),
        [
            ("2025-01-04", 1, True),
            ("2025-01-04", 2, False),
            ("2025-01-05", 1, False),
            ("2025-01-06", 1, False),
        ],
    )
    assert_same_table(
        metrics.read(), metrics_from_raw(stored_logs.read(), sensors, weather)
    )


def test_refresh_recovers_from_crash_between_commits_and_is_idempotent(
    spark, odd_folder, tmp_path
):
    logs, sensors, weather, changes, mines = read_tables(
        spark, odd_folder, *METRIC_INPUTS, "log_changes", "mines"
    )
    job = CorrectedMetrics(spark, str(tmp_path))
    job.seed(logs, valid_readings(sensors), weather)
    with crash_at_commit(2), pytest.raises(Crash):
        job.refresh(changes, mines)
    for _ in range(2):
        job.refresh(changes, mines)
        assert_same_table(
            job.metrics.read(),
            run_sql(load_sql("metrics_incremental_refresh"), odd_folder),
        )
        assert (job.metrics.version().number, job.logs.version().number) == (2, 2)


def test_refresh_updates_adjacent_mine_rows_across_large_date_gaps(spark, tmp_path):
    dates = [
        "2019-01-01",
        "2020-01-01",
        "2021-01-01",
        "2022-01-01",
        "2023-01-01",
        "2024-01-01",
        "2025-01-01",
    ]
    logs = make_df(
        spark,
        "production_logs",
        [(n, 1, date, 1, "Day", 30, "4.0") for n, date in enumerate(dates)],
    )
    weather = make_df(spark, "weather_daily", [(1, date, 25.0, 1.0) for date in dates])
    job = CorrectedMetrics(spark, str(tmp_path))
    job.seed(logs, valid_readings(make_df(spark, "equipment_sensors", [])), weather)
    changes = make_df(
        spark, "log_changes", [(1, 1, 3, 1, dates[3], 1, "Day", "60", "4.0")]
    )
    job.refresh(changes, make_df(spark, "mine_id bigint", [(1,)]))
    assert [row[-1] for row in sorted(collect_tuples(job.metrics.read()))] == [
        0,
        0,
        0,
        20,
        -10,
        -10,
        0,
    ]


def test_refresh_does_not_modify_lookback_rows(spark, tmp_path):
    dates = [datetime.date(2025, 1, 1) + datetime.timedelta(day) for day in range(90)]
    logs = make_df(
        spark,
        "production_logs",
        [(n, 1, date, 1, "Day", n * n, "4.0") for n, date in enumerate(dates)],
    )
    sensors = make_df(spark, "equipment_sensors", [])
    weather = make_df(spark, "weather_daily", [(1, date, 25.0, 1.0) for date in dates])
    job = CorrectedMetrics(spark, str(tmp_path))
    job.seed(logs, valid_readings(sensors), weather)
    changes = make_df(
        spark, "log_changes", [(1, 1, 50, 1, dates[50], 1, "Day", "1", "4.0")]
    )
    job.refresh(changes, make_df(spark, "mine_id bigint", [(1,)]))
    assert_same_table(
        job.metrics.read(), metrics_from_raw(job.logs.read(), sensors, weather)
    )


def test_all_rejected_batches_are_stored(spark, tmp_path):
    changes = make_df(
        spark,
        "log_changes",
        [(n, n, n, 1, None, 1, "Day", "1", "4.0") for n in range(25)],
    )
    apply_corrections(
        log_table(spark, str(tmp_path)),
        changes,
        make_df(spark, "mine_id bigint", [(1,)]),
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "void_batches")).select("batch_id"),
        [(n,) for n in range(25)],
    )


def test_backfill_commits_months_atomically_and_resumes_without_rewriting(
    spark, odd_folder, tmp_path
):
    logs, sensors, weather = read_tables(spark, odd_folder, *METRIC_INPUTS)
    table = backfill_table(spark, str(tmp_path))
    inputs = (logs, valid_readings(sensors), weather)
    with crash_at_commit(4), pytest.raises(Crash):
        backfill_metrics(table, *inputs)
    committed_files = set(table.read().inputFiles())
    assert len(list((tmp_path / "data").iterdir())) == 3
    assert_rows(table.read().select(F.month("date")).distinct(), [(12,), (1,)])

    failing_df = inputs[1].filter(raise_error("The readings were read again").isNull())
    assert backfill_metrics(table, logs, failing_df, weather) == [
        datetime.date(2025, month, 1) for month in (2, 3, 4)
    ]
    assert committed_files < set(table.read().inputFiles())
    assert dict(
        collect_tuples(table.read().select(F.month("date"), "run_no").distinct())
    ) == {12: 1, 1: 1, 2: 2, 3: 2, 4: 2}
    assert_same_table(
        table.read().drop("run_no"),
        run_sql(load_sql("production_metrics_daily"), odd_folder),
    )

    final_version = table.version()
    assert backfill_metrics(table, *inputs) == []
    assert table.version() == final_version
