"""Compare sketch-based estimates with exact results."""

import bisect

import pytest
from pyspark.sql.functions import col, date_add, lit, when

from pithead.plain_sql import expand_includes
from pithead.reports import queries
from pithead.reports.sketches import (
    active_machine_counts,
    find_heavy_hitter_machines,
    fuel_quantiles,
)
from tests.comparison import run_sql


def run_exact_query(statement, folder):
    return [
        tuple(row.values())
        for row in run_sql(expand_includes(statement), folder).to_pylist()
    ]


def test_quantiles_are_observed_values_within_rank_error(spark, any_folder):
    groups = run_exact_query(
        """SELECT site_id, CAST(date_trunc('month', date) AS DATE), list(fuel_consumption ORDER BY fuel_consumption)
        FROM {{valid_readings}} WHERE status = 'active' AND fuel_consumption IS NOT NULL GROUP BY ALL ORDER BY 1, 2""",
        any_folder,
    )
    estimates = sorted(queries.approx_fuel_quantiles(spark, any_folder).collect())
    for (site_id, month, values), row in zip(groups, estimates, strict=True):
        assert row[:3] == (site_id, month, len(values))
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            ranks = range(
                bisect.bisect_left(values, estimate) + 1,
                bisect.bisect_right(values, estimate) + 1,
            )
            assert any(
                abs(rank - quantile * len(values)) <= 0.001 * len(values) + 1
                for rank in ranks
            )


def test_machine_counts_cover_every_period(spark, any_folder):
    expected = run_exact_query(
        """SELECT ['day', 'month', 'all'][bit_count(grouping(month, date)) + 1], coalesce(date, month),
               count(*), count(DISTINCT equipment_id)
        FROM (SELECT *, CAST(date_trunc('month', date) AS DATE) AS month FROM {{valid_readings}})
        WHERE status = 'active' GROUP BY ROLLUP (month, date) HAVING count(*) > 0""",
        any_folder,
    )
    assert set(queries.approx_active_machines(spark, any_folder).collect()) == set(
        expected
    )


@pytest.fixture(scope="module")
def crowd(spark):
    """Return 400,000 skewed readings: three machines account for 33.3%, 1.1% and 0.4%; the rest have one each."""
    bucket = col("id") % 1000
    equipment_id = (
        when(bucket < 333, "flood")
        .when(bucket < 344, "busy")
        .when(bucket < 348, "calm")
    )
    return spark.range(0, 400_000, 1, 16).select(
        lit(1).alias("site_id"),
        date_add(lit("2025-01-01"), (col("id") % 3).cast("int")).alias("date"),
        equipment_id.otherwise(col("id").cast("string")).alias("equipment_id"),
        lit("active").alias("status"),
        (col("id") * 7919 % 400_000).cast("double").alias("fuel_consumption"),
    )


def test_large_group_quantiles_stay_within_rank_error(crowd):
    row = fuel_quantiles(crowd).first()
    assert row[3:] == pytest.approx((200_000, 360_000, 396_000), abs=400)


def test_high_cardinality_machine_count_is_within_five_percent(crowd):
    overall = active_machine_counts(crowd).filter("grain = 'all'").first()
    assert overall.machine_estimate == pytest.approx(652 * 400 + 3, rel=0.05)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(crowd):
    heavy_hitters = find_heavy_hitter_machines(crowd).collect()
    assert {row.total_readings for row in heavy_hitters} == {400_000}
    estimates = {row.equipment_id: row.reading_estimate for row in heavy_hitters}
    assert estimates == pytest.approx({"flood": 133_200, "busy": 4_400}, abs=500)
