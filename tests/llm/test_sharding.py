from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from pithead.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    collect_by_id,
    corpus,
    physical_plan,
    generate_text,
    with_conflicting_columns,
)


def shard_sizes(sharded_df):
    """Validate row sizes and slot numbering, then return the total bytes per shard."""
    rows_by_shard = defaultdict(list)
    for row in sharded_df.collect():
        assert row["size"] == len((row.text or "").encode()) + 8
        rows_by_shard[row.shard].append(row)
    for rows in rows_by_shard.values():
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
    return {
        shard: sum(row["size"] for row in rows) for shard, rows in rows_by_shard.items()
    }


@pytest.mark.parametrize("shards", [1, 3, 24])
def test_shards_are_balanced_despite_skew_from_duplicates(spark, shards):
    texts = [
        generate_text(seed, seed % 40) if seed % 3 else generate_text(0, 20)
        for seed in range(3000)
    ]
    sizes = shard_sizes(assign_shards(corpus(spark, texts), shards, tolerance=0))
    target_size = sum(sizes.values()) / shards
    max_row_size = max(map(len, texts)) + 8
    assert sorted(sizes) == list(range(shards))
    assert all(abs(size - target_size) <= max_row_size for size in sizes.values())


def test_meets_tolerance_without_splitting_small_duplicate_groups(spark):
    sharded_df = assign_shards(
        corpus(spark, [generate_text(seed // 3, 20) for seed in range(3000)]),
        8,
        tolerance=0.02,
    )
    sizes = shard_sizes(sharded_df)
    assert all(
        abs(size / (sum(sizes.values()) / 8) - 1) <= 0.04 for size in sizes.values()
    )
    assert sharded_df.select("text", "shard").distinct().count() == 1000


def test_assignment_is_independent_of_partitioning_and_shuffles_at_most_once(spark):
    docs = corpus(spark, [generate_text(seed, 10) for seed in range(300)])
    sharded_df = assign_shards(docs, 5)
    assert (
        physical_plan(sharded_df).count("Exchange")
        <= physical_plan(docs).count("Exchange") + 1
    )
    assert "Python" not in physical_plan(sharded_df)
    assert collect_by_id(sharded_df, "shard", "slot") == collect_by_id(
        assign_shards(docs.repartition(7), 5), "shard", "slot"
    )


def test_assigns_slots_to_edge_case_and_duplicate_rows(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 100_000), *["twice"] * 4]
    ids = [*range(len(EDGE_CASE_TEXTS) + 1), 90, 90, None, None]
    sharded_df = assign_shards(
        with_conflicting_columns(
            corpus(spark, texts, ids), "size", "shard", "slot", "key", "cell"
        ),
        24,
    )
    assert sharded_df.count() == len(texts)
    assert set(shard_sizes(sharded_df)) <= set(range(24))
    assert_extra_columns_preserved(sharded_df)


def test_output_files_contain_consecutive_slots_of_one_shard(spark, tmp_path):
    write_shards(
        corpus(spark, [generate_text(seed, 10) for seed in range(200)]),
        str(tmp_path / "shards"),
        2,
    )
    slots_per_file = [
        pq.read_table(path)["slot"].to_pylist()
        for path in tmp_path.glob("shards/shard=*/*.parquet")
    ]
    assert all(
        slots == list(range(slots[0], slots[-1] + 1)) for slots in slots_per_file
    )
    assert sum(map(len, slots_per_file)) == 200


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(corpus(spark, []), 24).collect() == []
    with pytest.raises(ValueError, match="at least one shard"):
        assign_shards(corpus(spark, []), 0)
