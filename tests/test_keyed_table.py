import random

import pytest
from pyspark.errors import PySparkException

from pithead.sinks.keyed_table import DELETED_COLUMN, KeyedTable
from tests.builders import assert_rows, make_df, collect_tuples

SCHEMA = "id bigint, value string"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "a table"), SCHEMA, ["id"], compact_after=3)


def test_new_table_is_empty_with_declared_schema(table):
    assert table.read().collect() == []
    assert table.read().dtypes == [("id", "bigint"), ("value", "string")]


def test_upserts_and_deletes_match_reference_dict_across_compactions(spark, table):
    rng, expected = random.Random(3), {}
    for step in range(9):
        batch = [
            (key, rng.choice([None, f"v{step}"]), rng.random() < 0.3)
            for key in rng.sample(range(12), 6)
        ]
        table.upsert(make_df(spark, f"{SCHEMA}, {DELETED_COLUMN} boolean", batch))
        for key, value, deleted in batch:
            expected[key] = value
            if deleted:
                del expected[key]
        assert_rows(table.read(), list(expected.items()))
        assert table.version().number == step + 1
        assert len(table.version().changes) <= 3
    table.compact()
    assert not table.version().changes
    assert_rows(table.read(), list(expected.items()))


def test_small_changes_are_merged_without_rewriting_large_base(spark, table):
    base = (
        table.seeded(make_df(spark, SCHEMA, [(key, "old") for key in range(100)]))
        .version()
        .base
    )
    table.upsert(
        make_df(spark, f"{SCHEMA}, {DELETED_COLUMN} boolean", [(0, None, True)])
    )
    for step in range(4):
        table.upsert(
            make_df(spark, f"{SCHEMA}, place int", [(1, f"v{step}", 2), (1, "z", 1)]),
            order=["place"],
        )
    assert (table.version().base, len(table.version().changes)) == (base, 3)
    assert_rows(table.read().filter("id < 3"), [(1, "v3"), (2, "old")])


def test_deleted_key_can_be_reinserted(spark, table):
    table.insert(make_df(spark, SCHEMA, [(1, "old")]))
    table.upsert(
        make_df(spark, f"{SCHEMA}, {DELETED_COLUMN} boolean", [(1, None, True)])
    )
    table.insert(make_df(spark, SCHEMA, [(1, "new")]))
    assert collect_tuples(table.read()) == [(1, "new")]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.insert(make_df(spark, SCHEMA, [(1, "old")]), progress={"step": 1})
    with pytest.raises(PySparkException, match="Key column id is null"):
        table.upsert(
            make_df(spark, SCHEMA, [(1, "new"), (2, "new"), (None, "bad")]),
            progress={"step": 2},
        )
    assert collect_tuples(table.read()) == [(1, "old")]
    assert table.version().progress == {"step": 1}


def test_reads_have_snapshot_isolation(spark, table):
    snapshot_df = table.seeded(make_df(spark, SCHEMA, [(1, "old")])).read()
    table.upsert(make_df(spark, SCHEMA, [(1, "new")]))
    table.compact()
    assert collect_tuples(snapshot_df) == [(1, "old")]
    assert collect_tuples(
        table.seeded(make_df(spark, SCHEMA, [(9, "ignored")])).read()
    ) == [(1, "new")]


def test_rejects_commit_from_stale_version(spark, table):
    stale_version = table.version()
    table.insert(make_df(spark, SCHEMA, [(1, "first")]))
    with pytest.raises(FileExistsError):
        table.commit(stale_version)
    assert collect_tuples(table.read()) == [(1, "first")]


def test_rejects_schema_and_key_mismatches(spark, table):
    table.insert(make_df(spark, SCHEMA, [(1, "a")]))
    with pytest.raises(ValueError, match=r"missing \['value'\]"):
        table.upsert(make_df(spark, "id bigint", [(1,)]))
    with pytest.raises(ValueError, match="keyed by id"):
        KeyedTable(spark, table.folder, SCHEMA, ["value"]).read()
