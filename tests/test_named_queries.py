"""Compare the named queries with their reference SQL."""

import pytest

from pithead.catalog import get_named_queries
from pithead.plain_sql import load_sql
from pithead.reports import timelines
from tests.comparison import assert_same_table, run_sql

# These queries have no unique correct result; test_sketches.py and test_models.py check their guarantees.
QUERIES_WITHOUT_SQL = [
    "approx_active_machines",
    "approx_chatty_machines",
    "approx_fuel_quantiles",
    "machine_usage_clusters",
    "maintenance_risk",
    "production_forecast",
    "robust_rain_effect",
]
TIMELINE_QUERIES = [
    "downtime_episodes",
    "fleet_standstills",
    "machine_reliability",
    "status_transitions",
    "time_weighted_utilization",
]


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_sketch_and_model_queries_handle_empty_tables(spark, empty_folder, name):
    rows = get_named_queries()[name](spark, empty_folder).collect()
    null_coefficient_rows = [
        (term, None, 0) for term in ("intercept", "rain", "rain_before")
    ]
    assert rows == (null_coefficient_rows if name == "robust_rain_effect" else [])


@pytest.mark.parametrize("name", TIMELINE_QUERIES)
@pytest.mark.parametrize("flood", [500, 10**9])
def test_timelines_match_reference_sql_with_skew_handling(
    spark, odd_folder, monkeypatch, name, flood
):
    monkeypatch.setattr(timelines, "FLOOD_READINGS", flood)
    monkeypatch.setattr(timelines, "BUSY_READINGS", 500)
    assert_same_table(
        get_named_queries()[name](spark, odd_folder),
        run_sql(load_sql(name), odd_folder),
    )


def test_sort_by_date_returns_rows_in_order(spark, odd_folder):
    rows = get_named_queries()["sort_by_date"](spark, odd_folder).collect()
    sort_keys = [(row.date, row.mine_id, row.site_id) for row in rows]
    assert sort_keys == sorted(sort_keys)
