import random

import pyarrow.parquet as pq
import pytest

from pithead.llm.line_dedup import drop_lines, hash_lines, remove_frequent_lines
from pithead.llm.line_index import LineIndex
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    collect_by_id,
    corpus,
    physical_plan,
    with_conflicting_columns,
)


@pytest.mark.parametrize(("batches", "min_length"), [(1, 1), (4, 3), (7, 1)])
def test_remove_frequent_lines_matches_brute_force(spark, batches, min_length):
    rng = random.Random(batches)
    lines = [
        "",
        " \t",
        "ok",
        "Home",
        " home\r",
        "HOME\x0b",
        "ÉCOLE Hall",
        "École hall",
        "école hall",
        " home",
    ]
    lines += [f"line {number}" for number in range(60)]
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(rng.choices(lines, k=rng.randint(1, 9))) for _ in range(60)),
    ]
    texts.append("\n".join(f"line {number % 20_000}" for number in range(60_000)))
    docs_df = with_conflicting_columns(
        corpus(spark, texts), "n_lines", "n_dropped", "line_number"
    )
    cleaned_df = remove_frequent_lines(
        docs_df, min_documents=5, min_length=min_length, batches=batches
    )
    expected = brute_force.without_frequent_lines(texts, 5, min_length)
    assert collect_by_id(cleaned_df, "n_lines", "n_dropped", "text") == [
        (1, 0, None),
        *expected[1:],
    ]
    assert "Python" not in physical_plan(cleaned_df)
    assert_extra_columns_preserved(cleaned_df)


def test_document_frequency_ignores_duplicate_rows_and_repeated_lines(spark):
    rows = [
        (None, "three\nmine"),
        (1, "two\ntwo\nthree"),
        (1, "two\ntwo\nthree"),
        (2, "two"),
        (3, "three"),
    ]
    docs_df = corpus(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    cleaned_df = remove_frequent_lines(docs_df, min_documents=3, batches=2)
    assert collect_by_id(cleaned_df, "text") == [
        "mine",
        "two\ntwo",
        "two\ntwo",
        "two",
        "",
    ]


def test_index_compacts_levels_and_resumes_from_storage(spark, tmp_path):
    folder = str(tmp_path / "it's an index")
    batches = [
        corpus(
            spark, [f"footer\nown {n}", f"footer\nrare\nother {n}"], [2 * n, 2 * n + 1]
        )
        for n in range(3)
    ]
    for batch_number, batch_df in enumerate(batches):
        for _ in range(2):
            LineIndex(spark, folder, min_documents=4, buckets=2).add(
                hash_lines(batch_df), f"week {batch_number}"
            )
    index = LineIndex(spark, folder, min_documents=4)
    assert [len(level) for level in index.levels] == [1, 1]
    cleaned_df = drop_lines(batches[0], hash_lines(batches[0]), index.frequent_lines())
    assert collect_by_id(cleaned_df, "text") == ["own 0", "rare\nother 0"]
    assert "Exchange" not in physical_plan(index.frequent_lines())
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("line_run")
    ]

    latest_run, compacted_run = (
        [
            pq.read_table(path)["line_hash"].to_pylist()
            for path in tmp_path.glob(f"*/{run}/*.parquet")
        ]
        for (run,) in index.levels
    )
    assert all(hashes == sorted(hashes) for hashes in latest_run + compacted_run)
    assert (len(compacted_run), sum(map(len, compacted_run))) == (2, 6)
    assert sum(map(len, latest_run)) == 3, "the footer was already known to be frequent"
    with pytest.raises(ValueError, match="counts up to 4"):
        LineIndex(spark, folder, min_documents=9)


def test_empty_corpus_returns_no_rows(spark):
    assert remove_frequent_lines(corpus(spark, [])).collect() == []
