"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pithead.llm.decontamination import drop_contaminated, find_contamination
from pithead.llm.fm_index import FMIndex
from tests.builders import make_df
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    collect_by_id,
    corpus,
    generate_text,
    with_conflicting_columns,
)

OUTPUT_COLUMNS = ("n_words", "n_hit", "item_ids", "contaminated", "spans", "clean_text")


def benchmark(spark, items):
    return make_df(spark, "item_id bigint, text string", items)


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.integers(1, 3), min_size=1, max_size=200),
    st.lists(st.integers(1, 3), min_size=1, max_size=6),
)
def test_fm_index_locates_exact_phrase_occurrences(text, phrase):
    index = FMIndex(np.array(text))
    symbols = np.array([symbol if symbol in text else -1 for symbol in phrase])
    (first_row,), (count,) = index.search(
        symbols, np.array([len(phrase)]), np.array([len(phrase)])
    )
    expected = [
        start
        for start in range(len(text))
        if text[start : start + len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(first_row, first_row + count))) == expected


@pytest.mark.parametrize(
    "block_bytes", [10**6, 1200], ids=["one block", "several blocks"]
)
def test_find_contamination_matches_brute_force(spark, block_bytes):
    rng = random.Random(3)
    items = [
        (item_id, generate_text(item_id, 10 + 3 * item_id)) for item_id in range(12)
    ]
    items += [
        (100, items[9][1].upper()),
        items[2],
        (None, "Two words"),
        (20, None),
        (21, "?!"),
        (22, "漢字だけの文章には"),
    ]
    items += [(23, "beyond"), (23, "ÉCOLE straße"), (24, "beyond the")]
    excerpts = [
        " ".join(text.split()[rng.randint(0, 4) :][: rng.randint(11, 40)])
        for _, text in items[:12] * 4
    ]
    texts = [
        f"{generate_text(seed, 30)} {excerpt},{rng.choice(excerpts)}"
        for seed, excerpt in enumerate(excerpts, 50)
    ]
    texts += [*EDGE_CASE_TEXTS, f"{generate_text(99, 200_000)} {items[5][1]}"]
    docs_df = with_conflicting_columns(corpus(spark, texts), *OUTPUT_COLUMNS)
    result_df = find_contamination(
        docs_df, benchmark(spark, items), block_bytes=block_bytes
    )
    assert collect_by_id(
        result_df, "n_words", "n_hit", "item_ids"
    ) == brute_force.contamination(texts, items)
    assert_extra_columns_preserved(result_df)


def test_overlapping_matches_merge_into_spans_within_document_boundaries(spark):
    texts = ["Café: a-b, C; b c d! Then a b c.", "ends with a b", "c starts this", None]
    items_df = benchmark(spark, [(1, "a b c"), (2, "b c d")])
    result_df = find_contamination(
        corpus(spark, texts).orderBy("doc_id").coalesce(1), items_df
    )
    assert collect_by_id(result_df, "clean_text") == ["Café: ! Then .", *texts[1:]]
    assert collect_by_id(result_df, "spans") == [[(7, 20), (27, 32)], [], [], []]


def test_drops_documents_at_five_percent_overlap_and_preserves_other_rows(spark):
    rows = [
        (1, "secret" + " filler" * 19),
        (None, "secret"),
        *[(2, "secret" + " filler" * 20)] * 2,
        (None, None),
    ]
    docs_df = with_conflicting_columns(
        corpus(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]),
        *OUTPUT_COLUMNS,
    )
    filtered_df = drop_contaminated(docs_df, benchmark(spark, [(1, "Secret!")]))
    assert filtered_df.columns == docs_df.columns
    assert collect_by_id(filtered_df, "doc_id", "text", "contaminated") == [
        (*row, "extra") for row in (rows[4], rows[2], rows[3])
    ]


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(corpus(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
    result_df = find_contamination(corpus(spark, ["a b", None]), benchmark(spark, []))
    assert collect_by_id(result_df, *OUTPUT_COLUMNS) == [
        (2, 0, [], False, [], "a b"),
        (0, 0, [], False, [], None),
    ]
