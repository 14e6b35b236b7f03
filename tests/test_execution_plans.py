"""Tests for physical plan properties that determine whether a query scales to large inputs."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from pithead.catalog import get_named_queries
from pithead.plans.metrics import detail_metrics
from pithead.reports import queries as reports
from pithead.session import session_settings
from tests.builders import make_df

REPORTS = [
    name
    for name, query in get_named_queries().items()
    if query.__module__ == reports.__name__
]


@pytest.fixture
def plan_of(spark, odd_folder, capsys):
    """Return a function that captures a named query's physical plan with auto-broadcast disabled."""

    def explain(name):
        no_broadcast_conf = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
        with session_settings(spark, no_broadcast_conf):
            get_named_queries()[name](spark, odd_folder).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "production_metrics_daily",
        "production_metrics_detail",
        "flag_production_logs",
        *REPORTS,
    ],
)
def test_plans_avoid_single_partitions_broadcasts_cross_joins_and_python_udfs(
    plan_of, name
):
    assert not re.search(
        "SinglePartition|Broadcast|Cartesian|Python|InArrow|InPandas", plan_of(name)
    )


def test_daily_metrics_scan_each_table_once_with_column_pruning(plan_of):
    plan = plan_of("production_metrics_daily")
    assert plan.count("FileScan parquet") == 3
    assert not re.search(r"received_at|temperature_2m_mean|shift|log_id", plan)
    assert "PushedFilters: [IsNotNull(equipment_id)" in plan


def test_daily_usage_parses_timestamps_once_and_aggregates_before_shuffle(plan_of):
    plan = plan_of("machine_daily_usage")
    assert plan.count("regexp_extract") == 1
    assert plan.count("Exchange") == 1
    assert "partial_count" in plan.split("Exchange")[1]


@pytest.mark.parametrize("name", ["scan_weather_json", "weather_response_audit"])
def test_weather_responses_are_parsed_once_without_shuffle(plan_of, name):
    plan = plan_of(name)
    assert plan.count("from_json") == 1
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "name", ["preview_rows", "top_mines_monthly", "idle_fuel_ranking"]
)
def test_rankings_apply_window_group_limit_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(name))


def test_detail_metrics_range_partition_before_fan_out_and_split_skewed_date(
    spark, capsys
):
    key_schema = "site_id bigint, date date"
    mines = [(1, f"2025-05-0{date}", 0, "1", 4.0) for date in range(1, 10)]
    mines += [(1, "2025-05-05", mine_id, "1", 4.0) for mine_id in range(1, 30)]
    machines = [
        (1, "2025-05-05", f"machine {number}", 50.0, 1.0) for number in range(30)
    ]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        df = detail_metrics(
            make_df(
                spark,
                f"{key_schema}, mine_id bigint, tons decimal(20,2), average_quality_grade double",
                mines,
            ),
            make_df(
                spark,
                f"{key_schema}, equipment_id string, equipment_utilization double, fuel_total double",
                machines,
            ),
            make_df(spark, "weather_daily", []),
            in_date_ranges=True,
        )
        df.sortWithinPartitions("date", "mine_id").explain()
        partitions = sorted(
            df.groupBy(spark_partition_id())
            .agg(F.min("date"), F.max("date"), count("*"))
            .collect()
        )
    assert "Exchange" not in capsys.readouterr().out.split("Join")[0]
    assert all(
        previous[2] <= current[1]
        for previous, current in zip(partitions, partitions[1:])
    )
    assert max(partition[3] for partition in partitions) < 0.4 * 30**4
