"""Tests for streaming jobs with late data, restarts and crashes. The corrupted files are synthetic."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from pithead.streaming import deduplication
from pithead.streaming.deduplication import DeduplicatedReadings
from pithead.streaming.fleet import (
    FleetStatus,
    SensorFileIngest,
    SlidingWindowFuelUsage,
)
from pithead.streaming.metrics import LiveMetrics
from pithead.streaming.production import CorrectedProduction, DumpIngest
from pithead.streaming.runner import StreamConfig, stream_table
from pithead.streaming.silences import SensorGaps
from tests import worked_example
from tests.builders import (
    LOG_INSERT,
    SENSOR_HEADER,
    assert_rows,
    write_source_file,
    make_df,
    collect_tuples,
)
from tests.crashes import crash_at_commit

RECEIVED_AT = "2025-06-01 00:00:00"


class StreamHarness:
    """Manage a job's landing folders, output folder and checkpoint. Each `run` call restarts the query."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.files = str(folder / "new files")
        self.result = str(folder / "result")
        self.schedule = StreamConfig(str(folder / "checkpoint"))

    def land(self, table, rows):
        make_df(self.spark, table, rows).coalesce(1).write.mode("append").parquet(
            str(self.folder / table)
        )
        return stream_table(self.spark, str(self.folder / table), table)

    def run(self, job, *inputs):
        job.start(*inputs, self.schedule).awaitTermination()

    def run_with_crash(self, job, *inputs, after_commit):
        crash = crash_at_commit(after_commit, after_publishing=True)
        with crash, pytest.raises(StreamingQueryException, match="Crash"):
            self.run(job, *inputs)
        self.run(job, *inputs)

    def readings(self, *readings):
        return self.land(
            "equipment_sensors", [(1, *reading, RECEIVED_AT) for reading in readings]
        )


@pytest.fixture
def site(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def dump(*logs):
    return "".join(
        f"{LOG_INSERT}('2025-05-{day}', 1, 'Day', {tons}, 4.0);" for day, tons in logs
    )


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_deduplicates_readings_by_normalized_values(
    spark, site, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(deduplication, "MAX_BROADCAST_HASHES", broadcast_limit)
    job = DeduplicatedReadings(spark, site.result)
    reading = ("2025-05-01 08:00:00", "A", None, None)
    site.run(
        job,
        site.readings(
            reading,
            reading,
            ("2025-05-01 08:00:00", "A", None, 0.0),
            ("bad", "A", None, 1.0),
        ),
    )
    site.run(
        job,
        site.readings(
            ("2025-05-01T08:00:00.000+07:00", "A", None, float("nan")),
            ("2025-05-01 08:00:00", "A", None, -0.0),
            ("2000-01-01 00:00:00", "A", "idle", 1.0),
        ),
    )
    job.start(
        site.readings(), StreamConfig(str(site.folder / "replay of everything"))
    ).awaitTermination()
    assert_rows(
        job.read().drop("site_id", "equipment_id"),
        [
            ("2025-05-01 08:00:00", None, None),
            ("2025-05-01 08:00:00", None, 0),
            ("2000-01-01 00:00:00", "idle", 1),
        ],
    )


def test_older_reading_does_not_overwrite_latest_status(spark, site):
    job = FleetStatus(spark, site.result)
    site.run(job, site.readings(("2025-05-02 08:00:00", "A", "idle", 1.0)))
    assert collect_tuples(job.read()) == [("A", 1, "2025-05-02 08:00:00", "idle", None)]
    site.land(
        "equipment_sensors", [(2, "2025-05-02 08:00:00", "A", None, 1.0, RECEIVED_AT)]
    )
    site.run_with_crash(
        job, site.readings(("2025-05-01 08:00:00", "A", "active", 1.0)), after_commit=1
    )
    assert collect_tuples(job.read()) == [
        ("A", 2, "2025-05-02 08:00:00", None, "2025-05-01 08:00:00")
    ]


def test_late_reading_updates_four_sliding_windows_exactly_once(spark, site):
    job = SlidingWindowFuelUsage(spark, site.result)
    site.run(job, site.readings(("2025-03-09 06:00:00", "A", "active", 10.0)))
    site.run_with_crash(
        job, site.readings(("2025-03-09 02:30:00", "B", None, -1.0)), after_commit=1
    )
    assert_rows(
        job.read().drop("site_id"),
        [
            ("2025-03-08 06:00:00", 1, 0, -1),
            ("2025-03-08 12:00:00", 2, 50, 9),
            ("2025-03-08 18:00:00", 2, 50, 9),
            ("2025-03-09 00:00:00", 2, 50, 9),
            ("2025-03-09 06:00:00", 1, 100, 10),
        ],
    )


def test_late_readings_split_shorten_and_remove_sensor_gaps(spark, site):
    def land_readings_at(*times):
        return site.readings(
            *[(f"2025-05-{time}:00:00", "A", None, None) for time in times]
        )

    def collect_gaps():
        return sorted(
            (start[8:13], hours) for _, _, start, _, hours in collect_tuples(job.read())
        )

    job = SensorGaps(spark, site.result)
    site.run(job, land_readings_at("02 00", "02 12", "05 00", "09 00"))
    assert collect_gaps() == [("02 12", 60), ("05 00", 96)]
    site.run_with_crash(
        job, land_readings_at("03 12", "05 00", "08 20"), after_commit=1
    )
    assert collect_gaps() == [("02 12", 24), ("03 12", 36), ("05 00", 92)]
    site.run(job, land_readings_at("01 11", "03 00"))
    assert collect_gaps() == [("01 11", 13), ("03 12", 36), ("05 00", 92)]


def test_sensor_files_are_ingested_exactly_once_after_crash(spark, site):
    job = SensorFileIngest(spark, site.result)
    content = SENSOR_HEADER + "2025-05-01 08:00:00,A,active,2\nbad,A,idle,9"
    write_source_file(site.files, 1, 1, content, name="week [1] 100%.csv")
    write_source_file(site.files, 1, 2, "not,a,sensor,file\n1,2,3,4")
    site.run(job, site.files)
    write_source_file(site.files, 1, 3, "")
    site.run(job, site.files)
    write_source_file(site.files, 1, 4, content, name="years old.csv")
    os.utime(f"{site.files}/site1-file4-years old.csv", (1e9, 1e9))
    write_source_file(
        site.files, 1, 5, SENSOR_HEADER + "2025-05-01 09:00:00,A,NA,NA\n" * 2
    )
    site.run_with_crash(job, site.files, after_commit=1)
    assert collect_tuples(job.read()) == [(1, "2025-05-01", "A", 4, 50, 4)]

    with pytest.raises(StreamingQueryException, match="is not the checkpoint"):
        job.start(
            site.files, StreamConfig(str(site.folder / "another checkpoint"))
        ).awaitTermination()


def test_quarantine_retains_all_invalid_sensor_files_after_restart(spark, site):
    for file_id in range(25):
        write_source_file(site.files, 1, file_id, "not,a,sensor,file")
    site.run_with_crash(
        SensorFileIngest(spark, site.result), site.files, after_commit=1
    )
    write_source_file(site.files, 1, 25, "nor,this")
    site.run(restarted_job := SensorFileIngest(spark, site.result), site.files)
    assert_rows(
        restarted_job.quarantine.read().select("file_id"),
        [(file_id,) for file_id in range(26)],
    )


@pytest.mark.parametrize("after_commit", [2, 3, 4], ids=["totals", "logs", "dumps"])
def test_dump_ingest_uses_latest_file_version_with_valid_logs(
    spark, site, after_commit
):
    job = DumpIngest(spark, site.result)
    write_source_file(site.files, 1, 2, dump((11, 10), (12, 20)), name="a.sql")
    write_source_file(site.files, 1, 3, dump((12, 5)), name="b.sql")
    site.run(job, site.files)
    write_source_file(site.files, 1, 1, dump((12, 999)), name="b.sql")
    write_source_file(site.files, 1, 4, dump((12, 30), (13, -1)), name="a.sql")
    write_source_file(site.files, 1, 5, dump((12, 999), (99, 1)), name="a.sql")
    write_source_file(site.files, 1, 6, "-- nothing this week", name="b.sql")
    site.run_with_crash(job, site.files, after_commit=after_commit)
    assert_rows(
        job.read(), [(1, "2025-05-12", 1, 2, 35, 4), (1, "2025-05-13", 1, 1, 0, 4)]
    )
    assert collect_tuples(job.quarantine.read()) == [(5, 1, "a.sql", "bad tuple")]


@pytest.mark.parametrize("after_commit", [2, 3], ids=["totals", "logs"])
def test_corrections_retract_replaced_values_regardless_of_arrival_order(
    spark, site, after_commit
):
    def make_log(log_id, day, tons, mine_id=1):
        return log_id, 1, f"2025-05-{day}", mine_id, "Day", tons, None

    job = CorrectedProduction(spark, site.result)
    mines = make_df(spark, "mine_id bigint", [(1,)])
    job.seed(
        make_df(
            spark,
            "production_logs",
            [make_log(1, 11, 10), make_log(2, 12, 20), make_log(3, 12, 1)],
        )
    )
    site.run(job, site.land("log_changes", [(1, 50, *make_log(2, 12, 25))]), mines)
    stale = (2, 40, *make_log(2, 13, 999))
    moved = (3, 40, *make_log(1, 12, 100))
    added = (4, 40, *make_log(9, 14, 7))
    invalid_batch = [
        (5, 60, *make_log(3, 12, 999)),
        (6, 60, *make_log(8, 12, 999, mine_id=404)),
    ]
    changes = site.land("log_changes", [stale, moved, added, *invalid_batch])
    site.run_with_crash(job, changes, mines, after_commit=after_commit)
    assert_rows(
        job.read(),
        [(1, "2025-05-12", 1, 3, 126, None), (1, "2025-05-14", 1, 1, 7, None)],
    )
    assert_rows(
        job.logs.read().select("log_id", "tons_extracted"),
        [(1, 100), (2, 25), (3, 1), (9, 7)],
    )
    assert_rows(job.quarantine.read().select("change_id"), [(5,), (6,)])


def test_metrics_converge_when_either_stream_is_late(spark, site):
    job = LiveMetrics(spark, site.result)
    weather = make_df(
        spark, "weather_daily", [(1, *day) for day in worked_example.WEATHER]
    )
    logs = [(log_id, 1, *log) for log_id, log in enumerate(worked_example.LOGS)]
    readings = worked_example.READINGS
    site.run(
        job,
        site.land("production_logs", logs[::2]),
        site.readings(*readings[::2]),
        weather,
    )
    site.run(job, site.land("production_logs", logs[1::2]), site.readings(), weather)
    site.run_with_crash(
        job,
        site.land("production_logs", []),
        site.readings(*readings[1::2]),
        weather,
        after_commit=1,
    )
    assert_rows(job.read(), [row[:-1] for row in worked_example.EXPECTED_DAILY_METRICS])


@pytest.fixture
def periods(spark, site):
    """Return two harnesses that share a checkpoint path but have separate landing folders and periods."""
    next_period = StreamHarness(spark, site.folder / "later")
    next_period.schedule = StreamConfig(site.schedule.checkpoint, period="later")
    return site, next_period


@pytest.mark.parametrize(
    "job_class", [FleetStatus, SlidingWindowFuelUsage, SensorGaps, DeduplicatedReadings]
)
def test_new_period_with_empty_state_matches_single_run(
    spark, periods, tmp_path, job_class
):
    early = ("2025-05-01 08:00:00", "A", "active", 1.0)
    late = ("2025-05-02 02:00:00", "A", "idle", 2.0)
    job = job_class(spark, periods[0].result)
    baseline = StreamHarness(spark, tmp_path / "unbroken")
    for period, readings in zip(periods, [(late, early), (early,)]):
        period.run(job, period.readings(*readings))
    baseline.run(
        baseline_job := job_class(spark, baseline.result),
        baseline.readings(late, early, early),
    )
    assert_rows(job.read(), collect_tuples(baseline_job.read()))


def test_live_metrics_aggregate_day_spanning_two_periods(spark, periods):
    job = LiveMetrics(spark, periods[0].result)
    weather = make_df(
        spark, "weather_daily", [(1, *day) for day in worked_example.WEATHER]
    )
    logs = [(log_id, 1, *log) for log_id, log in enumerate(worked_example.LOGS)]
    for index, period in enumerate(periods):
        readings = period.readings(*worked_example.READINGS[index::2])
        period.run(
            job, period.land("production_logs", logs[index::2]), readings, weather
        )
    assert_rows(job.read(), [row[:-1] for row in worked_example.EXPECTED_DAILY_METRICS])


def test_query_with_trigger_interval_stays_active(spark, site):
    job = FleetStatus(spark, site.result)
    query = job.start(
        site.readings(),
        StreamConfig(site.schedule.checkpoint, interval="100 milliseconds"),
    )
    try:
        site.readings(("2025-05-02 08:00:00", "A", "idle", 1.0))
        query.processAllAvailable()
        assert query.isActive
        assert job.read().count() == 1
    finally:
        query.stop()
