"""Test reports on small datasets against results calculated by hand from each report's intended behavior."""

import pytest
from pyspark.errors import PySparkException

from pithead.catalog import get_named_queries
from tests.builders import LOG_INSERT, assert_rows, make_df
from tests.odd_tables import write_tables

NAN = float("nan")


@pytest.fixture
def report(spark, tmp_path_factory):
    return lambda name, **tables: get_named_queries()[name](
        spark, write_tables(tmp_path_factory.mktemp("tables"), tables)
    )


def logs(*rows):
    """Build 2025 production logs for site 1 from (MM-dd, mine_id, tons[, grade[, shift]]) tuples."""

    def make_log(month_day, mine_id, tons, grade=None, shift="Day"):
        return 1, f"2025-{month_day}", mine_id, shift, tons, grade

    return [(log_id, *make_log(*row)) for log_id, row in enumerate(rows)]


def readings(*rows, site=1):
    """Build May 2025 sensor readings with no arrival delay from (dd HH, equipment_id, status[, fuel]) tuples."""

    def make_reading(day_hour, equipment_id, status, fuel=None):
        return (
            site,
            f"2025-05-{day_hour}:00:00",
            equipment_id,
            status,
            fuel,
            f"2025-05-{day_hour}:00:00",
        )

    return [make_reading(*row) for row in rows]


def rain(*amounts):
    """Build daily weather rows for site 1 from rainfall amounts, starting on May 1."""
    return [
        (1, f"2025-05-{day:02}", 25.0, amount) for day, amount in enumerate(amounts, 1)
    ]


RESET_CLOCK_READING = (
    2,
    "2000-01-01 00:00:00",
    "A",
    "maintenance",
    5.0,
    "2025-05-01 03:00:00",
)


def test_reliability_counts_only_observed_time_and_ignores_clock_resets(report):
    # Uptime is 4 + 2 + 8 hours, since the last 64-hour gap is capped at 8; downtime is 2 + 1 + 3 hours.
    sensors = readings(
        *[
            ("01 18", "A", "active"),
            ("01 22", "A", "maintenance"),
            ("02 00", "A", "maintenance"),
            ("02 01", "A", None),
        ],
        *[
            ("02 03", "A", "idle"),
            ("04 19", "A", "maintenance"),
            ("04 22", "A", "active"),
        ],
        site=2,
    )
    assert_rows(
        report("machine_reliability", equipment_sensors=sensors),
        [(2, "A", 2, 7, 3, 70, 0)],
    )
    assert_rows(
        report(
            "machine_reliability", equipment_sensors=[*sensors, RESET_CLOCK_READING]
        ),
        [(2, "A", 2, 7, 3, 70, 1)],
    )


def test_site_stays_use_latest_reading_per_day_and_ignore_clock_resets(report):
    site_1_readings = readings(
        ("01 08", "A", None),
        ("03 08", "A", None),
        ("04 08", "A", None),
        ("09 08", "A", None),
    )
    sensors = [
        *site_1_readings,
        *readings(("04 20", "A", None), ("06 08", "A", None), site=2),
        RESET_CLOCK_READING,
    ]
    assert_rows(
        report("machine_site_stays", equipment_sensors=sensors),
        [
            ("A", 1, 1, "2025-05-01", "2025-05-03", 2, 1),
            ("A", 2, 2, "2025-05-04", "2025-05-06", 2, 1),
            ("A", 3, 1, "2025-05-09", "2025-05-09", 1, 1),
        ],
    )


def test_clock_faults_include_one_day_ahead_and_exclude_skew_within_tolerance(report):
    timestamps = [
        "2025-05-02 03:00:00",
        "2025-05-01 04:00:01",
        "2025-05-01 04:00:00",
        "2024-05-01 03:00:00",
    ]
    sensors = [
        RESET_CLOCK_READING,
        *(
            (2, timestamp, "A", None, 1.5, RESET_CLOCK_READING[-1])
            for timestamp in timestamps
        ),
    ]
    faults_df = report("clock_fault_report", equipment_sensors=sensors)
    assert_rows(
        faults_df.select("clock", "reading_count", "fuel_total"),
        [("behind", 1, 5), ("ahead", 2, 3)],
    )


def test_standstills_span_midnight_end_at_unobserved_time_and_count_distinct_machines(
    report,
):
    sensors = readings(
        *[
            ("01 16", "A", "active"),
            ("01 20", "A", "idle"),
            ("02 04", "A", None),
            ("02 10", "A", "active"),
        ],
        *[("02 10", "A", "idle"), ("02 11", "A", "idle"), ("03 12", "A", "idle")],
        *[("01 14", "B", "idle"), ("02 08", "B", "idle"), ("02 09", "B", "active")],
        *[("01 12", "C", "idle"), ("02 01", "C", "idle"), ("02 02", "C", "idle")],
        *[("01 12", "D", "idle"), ("01 20", "D", "idle")],
    )
    assert_rows(
        report("fleet_standstills", equipment_sensors=sensors),
        [
            (1, "2025-05-01 12:00:00", "2025-05-01 16:00:00", 4, 3),
            (1, "2025-05-01 20:00:00", "2025-05-02 10:00:00", 14, 3),
            (1, "2025-05-02 11:00:00", "2025-05-02 19:00:00", 8, 1),
        ],
    )


def test_nearest_site_rainfall_crosses_date_line_and_breaks_ties_by_lowest_id(report):
    sites = [
        (1, "0", "179.5", "UTC"),
        (2, "0", "-179.5", "UTC"),
        (3, "1", "179.5", "UTC"),
        (4, "0", "-0.5", "UTC"),
    ]
    weather = [(site, "2025-05-01", None, float(site)) for site in (2, 3, 4)] + [
        (4, "2025-05-02", None, 0.0)
    ]
    log_rows = logs(*[(f"05-0{day}", 1, 1) for day in (1, 1, 2, 3, 4)]) + [
        (9, 404, "2025-05-01", 1, "Day", 1, None)
    ]
    weather += rain(NAN, None, None, 0)
    assert_rows(
        report(
            "nearest_site_rainfall",
            sites=sites,
            production_logs=log_rows,
            weather_daily=weather,
        ),
        [
            (1, "2025-05-01", 2, 111.194927, 2),
            (1, "2025-05-02", 4, 20015.086796, 0),
            (1, "2025-05-03", None, None, None),
            (404, "2025-05-01", None, None, None),
        ],
    )


def test_restatements_compare_latest_stored_and_dumped_versions(report):
    def make_dump_file(file_id, *rows):
        values = ",".join(
            f"('2025-05-0{day}', 1, 'Day', {tons_and_grade})"
            for day, tons_and_grade in rows
        )
        return file_id, 1, "dump", f"{LOG_INSERT}{values};"

    stored_logs = logs(
        ("05-01", 1, 5), ("05-01", 1, 10), ("05-02", 1, 20), ("05-03", 1, 30)
    )
    dumps = [
        make_dump_file(7, (1, "99, NULL"), (2, "25, NULL")),
        make_dump_file(8, (1, "10, NULL"), (3, "30, 4.5"), (4, "1, NULL")),
    ]
    restatements_df = report(
        "dump_restatements", production_logs=stored_logs, dump_files=dumps
    )
    assert_rows(
        restatements_df.select(
            "date", "file_id", "stored_tons", "dumped_tons", "dumped_grade"
        ),
        [("2025-05-02", 7, 20, 25, None), ("2025-05-03", 8, 30, 30, 4.5)],
    )


def test_correction_moves_tons_between_dates(report):
    def make_change(change_id, batch_id, log_id, day, tons, mine_id=1):
        return (
            change_id,
            batch_id,
            log_id,
            1,
            f"2025-05-0{day}",
            mine_id,
            "Day",
            tons,
            None,
        )

    changes = [
        make_change(1, 1, 0, 2, 7),
        make_change(2, 1, 1, 2, 25),
        make_change(3, 2, 2, 3, 30),
        make_change(4, 3, 2, 3, 99, mine_id=404),
    ]
    impact_df = report(
        "correction_impact",
        production_logs=logs(("05-01", 1, 10), ("05-02", 1, 20), ("05-03", 1, 30)),
        log_changes=changes,
        mines=[(1, 1, "M", "Mine", "Here", "Active")],
    )
    assert_rows(
        impact_df, [(1, "2025-05-01", 1, 10, 0, -10), (1, "2025-05-02", 1, 20, 32, 12)]
    )


def test_allocated_fuel_sums_to_fleet_total(report):
    log_rows = logs(
        ("05-01", 1, 30),
        ("05-01", 2, 10),
        ("05-02", 1, -5),
        ("05-02", 2, None),
        ("05-04", 1, 9),
    )
    sensors = readings(("01 08", "A", None, 60.0), ("01 09", "B", None, 40.0))
    sensors += readings(("02 08", "A", None, 8.0), ("03 08", "A", None, 3.0))
    allocation_df = report(
        "fleet_fuel_allocation", production_logs=log_rows, equipment_sensors=sensors
    )
    assert_rows(
        allocation_df.select("mine_id", "allocated_fuel"),
        [(1, 75), (2, 25), (1, 4), (2, 4), (None, 3)],
    )


def test_rain_spells_end_on_dry_or_unknown_days_and_measure_loss_against_dry_day_mean(
    report,
):
    rainy_day_logs = [
        ("05-02", 1, 30),
        ("05-02", 2, 30),
        ("05-04", 1, 90),
        ("05-06", 1, 110),
    ]
    log_rows = logs(("05-01", 1, 120), *rainy_day_logs, ("05-07", 1, 80))
    assert_rows(
        report(
            "rain_spell_losses",
            production_logs=log_rows,
            weather_daily=rain(0, 5, 1, 2, None, 4, 0),
        ),
        [
            (1, "2025-05-02", "2025-05-04", 8, 2, 150, 50),
            (1, "2025-05-06", "2025-05-06", 4, 1, 110, -10),
        ],
    )


def test_rollup_averages_logs_rather_than_group_means(report):
    log_rows = logs(
        ("05-01", 1, 30, 4), ("05-02", 1, -9, 6), ("05-02", 2, 10, 2), ("06-01", 1, 60)
    )
    assert_rows(
        report("production_rollup", production_logs=log_rows),
        [
            ("mine", "2025-05-01", 1, 1, 2, 30, 5, 4),
            ("mine", "2025-05-01", 1, 2, 1, 10, 2, 2),
            ("mine", "2025-06-01", 1, 1, 1, 60, None, None),
            ("site", "2025-05-01", 1, None, 3, 40, 4, 3.5),
            ("site", "2025-06-01", 1, None, 1, 60, None, None),
            ("month", "2025-05-01", None, None, 3, 40, 4, 3.5),
            ("month", "2025-06-01", None, None, 1, 60, None, None),
            ("all", None, None, None, 4, 100, 4, 3.5),
        ],
    )


def test_shift_comparison_normalizes_shift_names_and_compares_per_log(report):
    shifts = [(10, 4, "Day"), (30, None, " DAY "), (5, 3, "night"), (7, 9, "Night!")]
    log_rows = logs(
        *[("05-01", 1, *shift) for shift in shifts],
        ("05-01", 2, -1, 5, "Day"),
        ("05-01", 2, 8, None, "Night"),
    )
    assert_rows(
        report("shift_comparison", production_logs=log_rows),
        [
            (1, 1, "2025-05-01", 40, 5, 7, 4, 3, 0.25),
            (1, 2, "2025-05-01", 0, 8, 0, 5, None, None),
        ],
    )


def test_grade_tonnage_curve_accumulates_in_descending_grade_order(report):
    log_rows = logs(
        *[
            ("05-01", 1, tons, grade)
            for tons, grade in [(-4, 9), (10, 5), (10, 3), (20, 3), (500, None)]
        ]
    )
    assert_rows(
        report("grade_tonnage_curve", production_logs=log_rows),
        [(1, 9, 0, 0, 0, None), (1, 5, 10, 10, 25, 5), (1, 3, 30, 40, 100, 3.5)],
    )


def test_calendar_fills_date_gaps_and_resets_running_total_each_month(report):
    calendar_df = report(
        "production_calendar",
        production_logs=logs(("04-29", 1, 42), ("05-01", 1, 18), ("05-06", 1, 3)),
    )
    assert_rows(
        calendar_df.drop("site_id", "mine_id"),
        [
            ("2025-04-29", True, 42, 0, 42, 42),
            ("2025-04-30", False, 0, 1, 42, 21),
            ("2025-05-01", True, 18, 0, 18, 20),
            ("2025-05-02", False, 0, 1, 18, 15),
            ("2025-05-03", False, 0, 2, 18, 12),
            ("2025-05-04", False, 0, 3, 18, 10),
            ("2025-05-05", False, 0, 4, 18, 8.571429),
            ("2025-05-06", True, 3, 0, 21, 3),
        ],
    )


def test_scorecard_counts_fuel_and_rain_once_per_logged_day(report):
    scorecard_df = report(
        "site_monthly_scorecard",
        production_logs=logs(("05-01", 1, 30), ("05-01", 2, 10), ("05-02", 1, 60)),
        equipment_sensors=readings(
            *[
                ("01 08", "A", "active", 12.0),
                ("01 09", "A", "idle", -2.0),
                ("01 10", "A", None, NAN),
            ],
            *[("01 08", "B", "Active"), ("03 08", "A", "active", 99.0)],
        ),
        weather_daily=rain(4, NAN, 50),
    )
    assert_rows(scorecard_df, [(1, "2025-05-01", 2, 1, 100, 0.25, 25, 4)])


def test_idle_fuel_ranking_orders_by_rounded_fuel_then_equipment_id(report):
    sensors = readings(
        *[
            ("01 08", "b", "idle", 5.004),
            ("01 08", "C", "idle", 2.0),
            ("01 09", "C", "idle", 3.0),
        ],
        ("01 10", "C", None, 1.0),
        *[
            ("01 08", "A", "idle", 9.0),
            ("01 08", "D", "idle", -1.0),
            ("01 08", "E", "Idle", 50.0),
        ],
    )
    assert_rows(
        report("idle_fuel_ranking", equipment_sensors=sensors).drop(
            "month_start", "site_id"
        ),
        [(1, "A", 9, 9), (2, "C", 5, 6), (3, "b", 5, 5)],
    )


def test_missing_fuel_is_imputed_with_status_mean_then_machine_mean_then_zero(report):
    sensors = readings(
        *[
            ("01 08", "A", "active", 10.0),
            ("01 09", "A", "active", 20.0),
            ("02 08", "A", None, 3.0),
        ],
        *[
            ("02 09", "A", "active", NAN),
            ("02 10", "A", None),
            ("03 08", "A", "idle"),
            ("03 08", "B", "idle"),
        ],
    )
    assert_rows(
        report("impute_missing_fuel", equipment_sensors=sensors),
        [
            (1, "A", "2025-05-02", 2, 3, 21),
            (1, "A", "2025-05-03", 1, 0, 11),
            (1, "B", "2025-05-03", 1, 0, 0),
        ],
    )


def test_unknown_weather_is_neither_rainy_nor_dry(report):
    log_rows = logs(
        *[
            (f"05-0{day}", 1, tons)
            for day, tons in enumerate([80, 10, 30, 999, 999], 1)
        ],
        ("05-02", 2, 5),
    )
    assert_rows(
        report(
            "rain_vs_dry_production",
            production_logs=log_rows,
            weather_daily=rain(0, 1, 9, NAN),
        ),
        [(1, 1, 2, 1, 2, 20, 80, 0.25), (1, 2, 1, 0, 0, 5, None, None)],
    )


def test_rain_lag_correlation_detects_one_day_lag(report):
    log_rows = logs(("05-02", 1, 100), ("05-03", 1, 80), ("05-04", 1, 90))
    assert_rows(
        report(
            "rain_lag_correlation",
            production_logs=log_rows,
            weather_daily=rain(0, 2, 1, 3),
        ),
        [(1, 0, 3, 0.5), (1, 1, 3, -1), (1, 2, 2, None), (1, 3, 1, None)],
    )


def test_regression_recovers_exact_coefficients_and_requires_ten_days(report):
    weather = [
        (1, f"2025-05-{day:02}", 20.0 + day % 3, float(day)) for day in range(1, 11)
    ]
    daily_tons = [
        (date[5:], int(100 - 2 * rainfall + 3 * temperature))
        for _, date, temperature, rainfall in weather
    ]
    log_rows = logs(
        *[(day, 1, tons) for day, tons in daily_tons],
        *[(day, 2, tons) for day, tons in daily_tons[:9]],
    )
    assert_rows(
        report(
            "weather_regression_per_mine",
            production_logs=log_rows,
            weather_daily=weather,
        ),
        [(1, 1, 10, 100, -2, 3, 1), (1, 2, 9, None, None, None, None)],
    )


def test_strict_parse_raises_on_invalid_calendar_date(spark, tmp_path):
    rows = [(1, 1, 1, "2025-02-28"), (2, 1, 1, "2025-02-30")]
    raw_logs_df = make_df(
        spark, "log_id bigint, site_id bigint, mine_id bigint, date string", rows
    )
    raw_logs_df.write.parquet(str(tmp_path / "production_logs.parquet"))
    with pytest.raises(PySparkException, match="Not a yyyy-MM-dd date: 2025-02-30"):
        get_named_queries()["parse_date_strict"](spark, str(tmp_path)).collect()
