import pytest
from pyspark.sql.functions import spark_partition_id

from pithead.functions.measures import MetricRules
from pithead.plain_sql import load_sql
from pithead.plans.daily import machine_days, mine_days, valid_readings
from pithead.plans.metrics import daily_metrics, detail_metrics
from pithead.plans.queries import (
    METRIC_INPUTS,
    production_metrics_daily,
    production_metrics_detail,
)
from pithead.schemas import DAILY_METRICS_SCHEMA, DETAIL_METRICS_SCHEMA
from pithead.sources.tables import read_tables
from tests import worked_example
from tests.builders import assert_rows
from tests.comparison import assert_same_table, run_sql
from tests.odd_tables import write_tables

RECEIVED_AT = "2025-06-01 00:00:00"


@pytest.mark.parametrize(
    ("query", "schema", "expected"),
    [
        (
            production_metrics_daily,
            DAILY_METRICS_SCHEMA,
            worked_example.EXPECTED_DAILY_METRICS,
        ),
        (
            production_metrics_detail,
            DETAIL_METRICS_SCHEMA,
            worked_example.EXPECTED_DETAIL_METRICS,
        ),
    ],
)
def test_metrics_match_worked_example(spark, tmp_path, query, schema, expected):
    tables = {
        "production_logs": [
            (log_id, 1, *log) for log_id, log in enumerate(worked_example.LOGS)
        ],
        "equipment_sensors": [
            (1, *reading, RECEIVED_AT) for reading in worked_example.READINGS
        ],
        "weather_daily": [(1, *day) for day in worked_example.WEATHER],
    }
    metrics_df = query(spark, write_tables(tmp_path, tables))
    assert ", ".join(map(" ".join, metrics_df.dtypes)) == schema
    assert_rows(metrics_df, expected)


@pytest.mark.parametrize(
    ("metrics", "name"),
    [
        (daily_metrics, "production_metrics_daily"),
        (detail_metrics, "production_metrics_detail"),
    ],
)
@pytest.mark.parametrize("baseline_rows", [2, 7, 30])
def test_metrics_with_custom_rules_match_reference_sql(
    spark, odd_folder, metrics, name, baseline_rows
):
    rules = MetricRules(
        active_status="idle", rain_threshold_mm=2, baseline_rows=baseline_rows
    )
    reference_sql = (
        load_sql(name)
        .replace("'active'", "'idle'")
        .replace("precipitation_sum > 0", "precipitation_sum > 2")
        .replace("2 PRECEDING", f"{baseline_rows - 1} PRECEDING")
    )
    logs_df, sensors_df, weather_df = read_tables(spark, odd_folder, *METRIC_INPUTS)
    actual_df = metrics(
        mine_days(logs_df),
        machine_days(valid_readings(sensors_df), rules),
        weather_df,
        rules,
    )
    assert_same_table(actual_df, run_sql(reference_sql, odd_folder))


def test_detail_metrics_for_skewed_date_are_correct_and_spread_across_partitions(
    spark, tmp_path
):
    tables = {
        "production_logs": [
            (mine_id, 1, "2025-05-12", mine_id, "Day", 7 * mine_id, "4.0")
            for mine_id in range(3)
        ],
        "equipment_sensors": [
            (1, "2025-05-12 08:00:00", f"M{n}", "active", 1.0 + n, RECEIVED_AT)
            for n in range(260)
        ],
        "weather_daily": [(1, "2025-05-12", 25.0, 1.0)],
    }
    folder = write_tables(tmp_path, tables)
    detail_df = production_metrics_detail(spark, folder)
    assert_same_table(detail_df, run_sql(load_sql("production_metrics_detail"), folder))
    partition_sizes = [
        row["count"]
        for row in detail_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == (3 * 260) ** 2
    assert max(partition_sizes) < sum(partition_sizes) / 2
