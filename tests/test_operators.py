"""Compare each skew-safe operator with its naive equivalent."""

import datetime
import itertools
import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    desc,
    floor,
    lag,
    lit,
    spark_partition_id,
    when,
)

from pithead.functions.clock import floor_time
from pithead.operators.joins import (
    broadcast_if_small,
    skew_aware_join,
    filter_by_keys,
    salted_join,
    tiled_join,
)
from pithead.operators.medians import exact_median
from pithead.operators.ranking import latest_per_key, top_n_per_key
from pithead.operators.sequences import find_state_runs, with_lagged_values
from pithead.session import session_settings
from tests.builders import assert_rows, make_df, collect_tuples

SHUFFLE_ONLY_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def largest_partition_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    df = make_df(
        spark,
        "value int, key int, step int",
        [(9, 1, None), (8, 1, 1), (None, 1, 2), (7, 2, None)],
    )
    assert_rows(latest_per_key(df, ["key"], ["step"]), [(None, 1, 2), (7, 2, None)])


def test_top_n_per_key_ranks_rows_within_each_key(spark):
    df = make_df(spark, "key int, value int", [(1, 5), (1, 7), (1, 6), (2, 1)])
    assert_rows(
        top_n_per_key(df, ["key"], [desc("value")], 2),
        [(1, 7, 1), (1, 6, 2), (2, 1, 1)],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, how):
    facts_df = make_df(
        spark,
        "key int, fact int",
        [(key, n) for n in range(40) for key in (1, 1, 2, 3, None)],
    )
    lookup_df = make_df(
        spark,
        "key int, label string",
        [(1, "a"), (1, "b"), (2, "c"), (4, "d"), (None, "e")],
    )
    assert_rows(
        salted_join(facts_df, lookup_df, ["key"], how),
        collect_tuples(facts_df.join(lookup_df, "key", how)),
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_tiled_join_matches_standard_join(spark, how):
    row_counts = {
        1: (20, 17),
        2: (20, 0),
        3: (2, 2),
        4: (0, 9),
        5: (1, 0),
        6: (9, 1),
        None: (5, 5),
    }
    duplicates = [(7, 0)] * 10
    left_df, right_df = (
        make_df(
            spark,
            f"key int, {name} int",
            [(key, n) for key in row_counts for n in range(row_counts[key][side])]
            + duplicates,
        )
        for side, name in enumerate(["a", "b"])
    )
    assert_rows(
        tiled_join(left_df, right_df, ["key"], how, tile_rows=3),
        collect_tuples(left_df.join(right_df, "key", how)),
    )


def test_salted_and_tiled_joins_spread_single_key_across_partitions(spark):
    left_df = spark.range(300).select(floor(col("id") / 1000).alias("key"), "id")
    right_df = left_df.withColumnRenamed("id", "other")
    with session_settings(spark, SHUFFLE_ONLY_SETTINGS):
        assert largest_partition_share(left_df.join(right_df, "key")) == 1
        assert (
            largest_partition_share(
                salted_join(left_df, right_df.groupBy("key").count(), ["key"])
            )
            < 0.4
        )
        assert (
            largest_partition_share(
                tiled_join(left_df, right_df, ["key"], tile_rows=30)
            )
            < 0.25
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_standard_join(spark, how):
    facts_df = spark.range(3000).select(
        when(col("id") % 3 > 0, col("id") % 2 * col("id")).alias("key"), "id"
    )
    lookup_df = make_df(
        spark,
        "key bigint, name string",
        [(0, "hot"), (0, "again"), (5, "cold"), (None, ""), (2, "")],
    )
    assert_rows(
        skew_aware_join(facts_df, lookup_df, ["key"], how),
        collect_tuples(facts_df.join(lookup_df, "key", how)),
    )


def test_skew_aware_join_spreads_hot_key_across_partitions(spark):
    facts_df = spark.range(9000).withColumn("key", lit(1) + col("id") * 0)
    lookup_df = make_df(spark, "key bigint", [(1,)])
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        partition_sizes = (
            skew_aware_join(facts_df, lookup_df, ["key"])
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    assert max(size for _, size in partition_sizes) < 4500


def test_broadcast_hint_is_applied_only_within_row_limit(spark):
    df = spark.range(10)
    assert broadcast_if_small(df, max_rows=9) is df
    assert broadcast_if_small(df, max_rows=10) is not df


def test_filter_by_keys_matches_full_composite_key(spark):
    stored_df = make_df(
        spark,
        "value int, a int, b int",
        [(0, a, b) for a in range(4) for b in range(2)],
    )
    keys_df = make_df(spark, "a int, b int", [(1, 0), (1, 0), (3, 1)])
    assert_rows(filter_by_keys(stored_df, keys_df, ["a", "b"]), [(0, 1, 0), (0, 3, 1)])
    assert filter_by_keys(stored_df, keys_df.limit(0), ["a", "b"]).collect() == []


def test_filter_by_keys_does_not_widen_scan_for_outlier_date(spark, tmp_path, capsys):
    dates_df = spark.range(10_000).select(
        date_add(lit("2000-01-01"), col("id").cast("int")).alias("date")
    )
    dates_df.write.parquet(str(tmp_path / "days"))
    stored_df = spark.read.parquet(str(tmp_path / "days"))
    keys = [("2000-01-01",), ("2025-05-02",), ("2025-05-04",)]
    matched_df = filter_by_keys(stored_df, make_df(spark, "date date", keys), ["date"])
    assert_rows(matched_df, keys)
    matched_df.explain("formatted")
    assert "GreaterThanOrEqual(date,2025-05-02)" in capsys.readouterr().out
    assert filter_by_keys(stored_df, stored_df, ["date"]).count() == 10_000


@pytest.mark.parametrize("accuracy", [10, 100, 10_000])
def test_median_is_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = random.Random(accuracy)
    groups = {
        size: [rng.lognormvariate(0, 3) for _ in range(size)]
        for size in [*range(1, 130), 30_000, 30_001]
    }
    groups[0] = [-1e9] * 500 + [7.0] * 500
    rows = [(key, value) for key, group in groups.items() for value in [*group, None]]
    df = make_df(spark, "key int, value double", rows).repartition(7)
    assert set(exact_median(df, ["key"], "value", accuracy).collect()) == {
        (key, statistics.median(group), len(group)) for key, group in groups.items()
    }


@pytest.mark.parametrize("count", [1, 2, 4])
def test_lagged_values_match_lag_over_per_key_window(spark, count):
    rng = random.Random(count)
    rows = [
        (key, block, n, rng.choice([None, *range(9)]))
        for key in range(3)
        for block in range(25)
        for n in range(rng.choice([0, 1, 1, 2, 3, 12]))
    ]
    df = make_df(spark, "key int, block int, n int, value int", rows)
    key_window = Window.partitionBy("key").orderBy("block", "n")
    expected_df = df.withColumn(
        "preceding",
        array(*[lag("value", n + 1).over(key_window) for n in range(count)]),
    )
    actual_df = with_lagged_values(
        df, ["key"], col("block"), ["n"], col("value"), count
    )
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())


@pytest.mark.parametrize("unit", ["minute", "hour", "day"])
def test_state_runs_match_sequential_scan_per_key(spark, unit):
    rng = random.Random(5)
    observations = []
    expected = []
    for key in range(12):
        timestamp, state, series = datetime.datetime(2025, 3, 8), 0, []
        for _ in range(rng.choice([1, 2, 300])):
            timestamp += datetime.timedelta(
                minutes=rng.choice([1, 1, 5, 5, 30, 60, 600])
            )
            state = rng.choice([state, state, 0, 1, 2])
            series.append((key, timestamp, state))
        observations += series
        runs = [
            list(run)
            for _, run in itertools.groupby(
                series, key=lambda observation: observation[2]
            )
        ]
        for run, next_run in itertools.zip_longest(runs, runs[1:]):
            transition = (
                (str(next_run[0][1]), next_run[0][2]) if next_run else (None, None)
            )
            expected.append((key, run[0][2], str(run[0][1]), *transition, len(run)))
    df = make_df(spark, "key int, time timestamp_ntz, level int", observations)
    assert_rows(
        find_state_runs(df, ["key"], floor_time(col("time"), unit), "time", "level"),
        expected,
    )
