"""Check that repeated statuses do not inflate the number of intervals used to compute standstills."""

import datetime

from pithead.reports.standstills import standstills
from pithead.reports.timelines import activity_intervals
from tests.builders import assert_rows, make_df


def test_repeated_statuses_merge_across_weeks_but_not_across_gaps(spark):
    times = [
        datetime.datetime(2025, 5, 1) + datetime.timedelta(hours=hour)
        for hour in (*range(200), *range(220, 400))
    ]
    sensors_df = make_df(
        spark,
        "equipment_sensors",
        [(1, str(time), "A", "idle", 1.0, time) for time in times],
    )
    assert activity_intervals(sensors_df).count() < 10
    assert_rows(
        standstills(sensors_df).select(
            "start_time", "standstill_hours", "machine_count"
        ),
        [("2025-05-01 00:00:00", 207, 1), ("2025-05-10 04:00:00", 179, 1)],
    )
