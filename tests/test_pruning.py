"""Test that incremental updates to a long history scan only a small fraction of the stored tables."""

import datetime
from contextlib import contextmanager

import pytest
from pyspark.sql.functions import col

from pithead.plans.daily import valid_readings
from pithead.plans.refresh import CorrectedMetrics
from pithead.session import session_settings
from pithead.streaming.metrics import LiveMetrics
from pithead.streaming.production import CorrectedProduction, DumpIngest
from pithead.streaming.silences import SensorGaps
from tests.builders import LOG_INSERT, write_source_file, make_df, collect_tuples
from tests.test_streaming import StreamHarness

DAYS = [str(datetime.date(2000, 1, 1) + datetime.timedelta(day)) for day in range(8000)]
LOGS = [(log_id, 1, day, 1, "Day", "10", "4.0") for log_id, day in enumerate(DAYS)]
OLD, RECENT = 100, 7900


@pytest.fixture
def site(spark, tmp_path):
    """Yield a stream harness that writes small files to simulate the many large files of a long history."""
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "250"}):
        yield StreamHarness(spark, tmp_path)


@contextmanager
def reading_little(spark):
    """Assert that the block reads some input and that every stage reads fewer than len(DAYS) / 4 records."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_input_records_by_stage():
        jvm_context.listenerBus().waitUntilEmpty()
        empty_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = (
            jvm_context.statusStore()
            .stageList(None, False, False, empty_quantiles, None)
            .take(200)
        )
        return {
            stage.stageId(): stage.inputRecords()
            for stage in map(stages.apply, range(stages.size()))
        }

    last_stage_id = max(get_input_records_by_stage())
    yield
    assert (
        0
        < max(
            count
            for stage_id, count in get_input_records_by_stage().items()
            if stage_id > last_stage_id
        )
        < len(DAYS) / 4
    )


def corrections(*log_ids):
    return [
        (log_id, 1, log_id, 1, DAYS[log_id], 1, "Day", "40", "4.0")
        for log_id in log_ids
    ]


def changed_days(totals_df):
    return sorted(
        day
        for (day,) in collect_tuples(
            totals_df.filter(col("total_production_daily") != 10).select("date")
        )
    )


def test_incremental_refresh_prunes_scans(spark, site):
    job = CorrectedMetrics(spark, site.result)
    sensors_df = make_df(
        spark,
        "equipment_sensors",
        [(1, f"{day} 08:00:00", "A", "active", 8.0, day) for day in DAYS],
    )
    weather_df = make_df(spark, "weather_daily", [(1, day, 25.0, 1.0) for day in DAYS])
    job.seed(
        make_df(spark, "production_logs", LOGS), valid_readings(sensors_df), weather_df
    )
    with reading_little(spark):
        job.refresh(
            make_df(spark, "log_changes", corrections(OLD)),
            make_df(spark, "mine_id bigint", [(1,)]),
        )
    updated_df = job.metrics.read().filter("weather_impact != 0").orderBy("date")
    assert collect_tuples(updated_df.select("fuel_efficiency", "weather_impact")) == [
        (0.2, 20),
        (0.8, -10),
        (0.8, -10),
    ]


def test_streamed_corrections_to_old_and_recent_logs_prune_scans(spark, site):
    job = CorrectedProduction(spark, site.result)
    job.seed(make_df(spark, "production_logs", LOGS))
    with reading_little(spark):
        site.run(
            job,
            site.land("log_changes", corrections(OLD, RECENT)),
            make_df(spark, "mine_id bigint", [(1,)]),
        )
    assert changed_days(job.read()) == [DAYS[OLD], DAYS[RECENT]]


def test_redelivered_dump_prunes_scans(spark, site):
    def build_dump(days, tons):
        return (
            LOG_INSERT
            + ",".join(f"('{day}', 1, 'Day', {tons}, 4.0)" for day in days)
            + ";"
        )

    job = DumpIngest(spark, site.result)
    other_days = DAYS[:OLD] + DAYS[OLD + 1 :]
    for file_id, (name, days) in enumerate(
        {
            "even": other_days[::2],
            "one day": [DAYS[OLD]],
            "odd": other_days[1::2],
        }.items()
    ):
        write_source_file(site.files, 1, file_id, build_dump(days, 10), name)
    site.run(job, site.files)
    write_source_file(site.files, 1, 9, build_dump([DAYS[OLD]], 40), "one day")
    with reading_little(spark):
        site.run(job, site.files)
    assert changed_days(job.read()) == [DAYS[OLD]]


def test_late_reading_in_recent_sensor_gap_prunes_scans(spark, site):
    job = SensorGaps(spark, site.result)
    site.run(
        job, site.readings(*[(f"{day} 00:00:00", "A", None, None) for day in DAYS])
    )
    with reading_little(spark):
        site.run(job, site.readings((f"{DAYS[RECENT]} 12:00:00", "A", None, None)))
    assert job.read().count() == len(DAYS) - 2


def test_live_metrics_prune_weather_scan(spark, site):
    make_df(
        spark, "weather_daily", [(1, day, 25.0, 3.0) for day in DAYS]
    ).write.parquet(str(site.folder / "weather"))
    job = LiveMetrics(spark, site.result)
    weather_df = spark.read.parquet(str(site.folder / "weather"))
    with reading_little(spark):
        site.run(
            job, site.land("production_logs", [LOGS[OLD]]), site.readings(), weather_df
        )
    assert collect_tuples(job.read().select("date", "rainfall_mm")) == [(DAYS[OLD], 3)]
