"""Hand-computed boundary cases for the reports, which generated data rarely covers."""

from pithead.plans.corrections import build_batch_report
from pithead.plans.daily import valid_readings
from pithead.reports import fleet, production, timelines
from pithead.schemas import MACHINE_KEY
from tests.builders import assert_rows, make_df, collect_tuples


def make_logs_df(spark, *logs):
    """Build production logs for site 1 from (date, mine_id, tons) tuples."""
    rows = [
        (log_id, 1, date, mine_id, "Day", tons, None)
        for log_id, (date, mine_id, tons) in enumerate(logs)
    ]
    return make_df(spark, "production_logs", rows)


def make_sensors_df(spark, *readings):
    """Build May 2025 sensor readings for one machine from (day and time, status, fuel) tuples."""
    rows = [
        (1, f"2025-05-{time}", "A", status, fuel, "2025-06-01")
        for time, status, fuel in readings
    ]
    return make_df(spark, "equipment_sensors", rows)


def test_day_exactly_at_threshold_is_not_an_outlier(spark):
    tons = [
        "100.00",
        "100.10",
        "100.10",
        "100.20",
        "100.20",
        "100.20",
        "100.30",
        "100.70",
        "100.71",
    ]
    logs_df = make_logs_df(
        spark, *[(f"2025-05-{day:02}", 1, amount) for day, amount in enumerate(tons, 1)]
    )
    assert collect_tuples(production.find_outlier_days(logs_df)) == [
        (1, 1, "2025-05-09", 100.71, 100.2, 0.1, "high")
    ]


def test_weekly_trend_spans_year_boundary_and_compares_only_consecutive_weeks(spark):
    logs = [
        ("2024-12-29", 1, 10),
        ("2024-12-30", 1, 5),
        ("2025-01-05", 1, 10),
        ("2025-01-13", 1, 7),
    ]
    assert_rows(
        production.weekly_trend(make_logs_df(spark, *logs)).drop("site_id", "mine_id"),
        [
            ("2024-12-23", 1, 10, None, None),
            ("2024-12-30", 2, 15, 10, 50),
            ("2025-01-13", 1, 7, None, None),
        ],
    )


def test_top_mines_breaks_ties_by_id_and_returns_null_shares_for_zero_total(spark):
    logs_df = make_logs_df(
        spark, ("2025-05-01", 9, -1), ("2025-05-01", 3, None), ("2025-05-01", 5, 0)
    )
    top_df = production.top_mines(logs_df, make_df(spark, "mines", []), count=2)
    assert_rows(
        top_df.select("place", "mine_id", "mine_name", "share_pct"),
        [(1, 3, None, None), (2, 5, None, None)],
    )


def test_fuel_exactly_three_times_median_is_not_an_anomaly(spark):
    fuel_values = [2.9, 3.0, 8.0, 10.0, 27.0, 27.5, 27.5, -1.0]
    readings_df = valid_readings(
        make_sensors_df(
            spark, *[("01 08:00:00", "active", fuel) for fuel in fuel_values]
        )
    )
    assert_rows(
        fleet.find_fuel_anomalies(readings_df).select(
            "fuel_consumption", "median_fuel", "direction"
        ),
        [(-1, 9, "low"), (2.9, 9, "low"), (27.5, 9, "high"), (27.5, 9, "high")],
    )


def test_status_intervals_are_capped_and_split_at_midnight(spark):
    sensors_df = make_sensors_df(
        spark,
        ("01 22:00:00", "idle", None),
        ("01 22:00:00", "active", None),
        ("03 16:00:00", "idle", None),
        ("05 00:00:00", "active", None),
    )
    assert_rows(
        timelines.compute_time_weighted_utilization(sensors_df).drop(*MACHINE_KEY),
        [
            ("2025-05-01", 7200, 7200, 100),
            ("2025-05-02", 21600, 21600, 100),
            ("2025-05-03", 28800, 0, 0),
        ],
    )


def test_reading_on_hour_boundary_is_forward_filled_for_eight_hours(spark):
    sensors_df = make_sensors_df(
        spark, ("01 10:00:00", "idle", None), ("01 10:00:00", "active", None)
    )
    hourly_df = timelines.hourly_status(sensors_df).select("hour_start", "status")
    assert_rows(
        hourly_df, [(f"2025-05-01 {hour}:00:00", "active") for hour in range(10, 18)]
    )


def test_insert_is_attributed_to_later_batch_after_rollback(spark):
    def make_change(change_id, batch_id, mine_id):
        return change_id, batch_id, 77, 1, "2025-05-01", mine_id, "Day", 1, None

    changes_df = make_df(
        spark,
        "log_changes",
        [
            make_change(1, 1, 1),
            make_change(2, 1, None),
            make_change(3, 2, 1),
            make_change(4, 2, 1),
        ],
    )
    report_df = build_batch_report(
        make_logs_df(spark), changes_df, make_df(spark, "mine_id bigint", [(1,)])
    )
    assert_rows(
        report_df, [(1, 2, 1, "rolled_back", 0, 0), (2, 2, 0, "committed", 1, 1)]
    )
