"""Check that lookups with many keys are not broadcast, even when they are small on disk."""

import pytest

from pithead.operators.joins import filter_by_keys, salted_join
from pithead.plans.corrections import with_known_mine
from pithead.storage import materialize


@pytest.mark.parametrize("many_per_key", [False, True])
def test_large_key_set_is_not_broadcast(spark, capsys, many_per_key):
    keys_df = materialize(spark.range(50_000), "wanted")
    matched_df = filter_by_keys(
        spark.range(0, 100_000, 2), keys_df, ["id"], many_per_key
    )
    matched_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert matched_df.count() == 25_000


def test_broadcast_decision_uses_lookup_size_after_salting(spark, capsys):
    salted_join(
        spark.range(10**9),
        materialize(spark.range(500_000), "lookup"),
        ["id"],
        "left_semi",
    ).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_large_mines_table_is_not_broadcast(spark, capsys):
    mines_df = materialize(spark.range(25_000).toDF("mine_id"), "mines")
    flagged_df = with_known_mine(spark.range(24_990, 25_010).toDF("mine_id"), mines_df)
    flagged_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert dict(flagged_df.collect()) == {
        mine_id: mine_id < 25_000 for mine_id in range(24_990, 25_010)
    }
