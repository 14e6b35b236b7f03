import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pithead.llm.arrays import build_suffix_array
from pithead.llm.multikey_sort import multikey_quicksort, to_padded_matrix
from pithead.llm.suffix_dedup import remove_repeated_spans
from pithead.llm.suffix_sampling import sample_suffixes
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    collect_by_id,
    corpus,
    generate_text,
    with_conflicting_columns,
)


def assert_equals_brute_force(spark, texts, window, **options):
    deduplicated_df = remove_repeated_spans(corpus(spark, texts), window, **options)
    assert collect_by_id(
        deduplicated_df, "removed_spans", "kept_bytes"
    ) == brute_force.remove_duplicate_substrings(texts, window)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.text("ab", max_size=20).map(str.encode), min_size=1, max_size=60))
def test_multikey_quicksort_returns_sort_order_and_common_prefix_lengths(strings):
    order, lcp_lengths = multikey_quicksort(
        to_padded_matrix(pa.array(strings, pa.binary()))
    )
    sorted_strings = [strings[index] for index in order]
    assert sorted_strings == sorted(strings)
    for previous, current, lcp_length in zip(
        sorted_strings, sorted_strings[1:], lcp_lengths[1:]
    ):
        assert min(lcp_length, len(current)) == len(
            os.path.commonprefix([previous, current])
        )


@settings(max_examples=100, deadline=None)
@given(st.lists(st.sampled_from([1, 2, 2**30]), max_size=80))
def test_prefix_doubling_sorts_all_suffixes(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, np.int64)).tolist() == expected


@pytest.mark.parametrize(
    "suffixes_per_bucket", [10**6, 40], ids=["one bucket", "many buckets"]
)
def test_deduplicates_shared_passages_identical_documents_and_periodic_text(
    spark, suffixes_per_bucket
):
    rng = random.Random(1)
    passage = generate_text(0, 90).replace("ka", "kä")
    overlapping_texts = [
        generate_text(seed, 9) + passage[rng.randint(0, 300) :][: rng.randint(90, 200)]
        for seed in range(1, 80)
    ]
    periodic_texts = ["ab" * 400, "x" * 99, "y" * 100, "z" * 101, "\x00" * 150]
    periodic_texts += ["word " * 70 + "other " * 40, passage[:70] * 5]
    texts = [
        *EDGE_CASE_TEXTS,
        *overlapping_texts,
        *[f"{passage}{n % 20}" for n in range(30)],
        *periodic_texts,
    ]
    texts += [passage[:100], passage[:100], passage[:50], passage[:50], passage[50:110]]
    assert_equals_brute_force(
        spark, texts, 100, suffixes_per_bucket=suffixes_per_bucket
    )


@pytest.mark.parametrize("window", [1, 7, 12, 25])
def test_boundary_cases_with_small_alphabet(spark, window):
    rng = random.Random(window)
    texts = [
        "".join(rng.choices("ab\x00", [8, 1, 1], k=rng.randint(0, 150)))
        for _ in range(40)
    ]
    assert_equals_brute_force(spark, texts, window, suffixes_per_bucket=60)


def test_handles_text_longer_than_one_hashing_chunk(spark):
    text = generate_text(1, 60_000)
    assert_equals_brute_force(
        spark, [text + text[100_000:300_000], "q" * 600_000, text[262_000:262_300]], 100
    )


def test_sampling_selects_only_candidate_duplicate_suffixes(spark):
    unique_text = random.Random(2).randbytes(20_000).hex()
    constant_text = "q" * 40_000
    assert (
        sample_suffixes(corpus(spark, [unique_text, constant_text]), 100)
        .filter("anchor IS NOT NULL")
        .count()
        < 100
    )


def test_handles_null_ids_duplicate_ids_and_duplicate_rows(spark):
    shared_text = "0123456789"
    repeated_text = "abcdefghij"
    rows = [
        (None, shared_text),
        (-5, shared_text),
        (1, repeated_text),
        (1, repeated_text),
        (2, f"<{repeated_text}>"),
    ]
    rows += [(3, "QRSTU+"), (3, "QRSTU-")]
    docs = corpus(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    deduplicated_df = remove_repeated_spans(
        with_conflicting_columns(docs, "removed_spans", "kept_bytes"),
        5,
        suffixes_per_bucket=2,
    )
    kept_bytes = collect_by_id(deduplicated_df, "kept_bytes")
    assert kept_bytes[:5] == [
        shared_text.encode(),
        b"",
        repeated_text.encode(),
        repeated_text.encode(),
        b"<>",
    ]
    assert sorted(map(len, kept_bytes[5:])) == [1, 6]
    assert_extra_columns_preserved(deduplicated_df)


def test_handles_empty_input_and_rejects_zero_window(spark):
    assert remove_repeated_spans(corpus(spark, [])).collect() == []
    with pytest.raises(ValueError, match="between 1 and"):
        remove_repeated_spans(corpus(spark, []), 0)
