"""Approximate fleet statistics that shuffle small mergeable sketches instead of rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from pithead.functions.clock import month_start
from pithead.functions.measures import ACTIVE
from pithead.operators.frequent import find_frequent_values
from pithead.reports.fleet import working_fuel

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 4_000
DISTINCT_SKETCH_BITS = 14


def fuel_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate fuel quantiles of active readings by site and month, with a rank error of at most 0.025%."""
    estimates = percentile_approx(
        "fuel_consumption", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        working_fuel(readings)
        .groupBy("site_id", month_start())
        .agg(
            count("*").alias("reading_count"),
            *[estimates[i].alias(name) for i, name in enumerate(QUANTILES)],
        )
    )


def active_machine_counts(readings: DataFrame) -> DataFrame:
    """Estimate distinct active machines per day, per month and overall, with a standard error under 1%.

    HyperLogLog sketches are built once per day, then merged for the longer periods.
    """
    # Hash the id first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("equipment_id"), DISTINCT_SKETCH_BITS)
    active_readings = readings.filter(col("status") == ACTIVE)
    daily_sketches = active_readings.groupBy("date").agg(
        count("*").alias("rows"), sketch.alias("ids")
    )
    grain = lit(["day", "month", "all"])[bit_count(grouping_id())]
    return (
        daily_sketches.select("*", month_start())
        .rollup("month_start", "date")
        .agg(
            grain.alias("grain"),
            F.sum("rows").alias("reading_count"),
            hll_sketch_estimate(hll_union_agg("ids")).alias("machine_estimate"),
        )
        .select(
            "grain",
            coalesce("date", "month_start").alias("period_start"),
            "reading_count",
            "machine_estimate",
        )
    )


def find_heavy_hitter_machines(sensors: DataFrame, share: float = 0.01) -> DataFrame:
    """Find heavy hitters: every machine with more than `share` of the raw rows, and none with under half that."""
    return find_frequent_values(sensors, "equipment_id", share).toDF(
        "equipment_id", "reading_estimate", "total_readings"
    )
