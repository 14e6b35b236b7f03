"""Tests for secret scanning. All keys, tokens and passwords in this file are fake."""

import random
import string

import pytest

from pithead.llm.secret_scan import (
    RandomnessModel,
    build_labelled_samples,
    scan_secrets,
)
from tests.builders import make_df
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    collect_by_id,
    corpus,
    physical_plan,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    *(
        "password",
        "PassWd",
        "my_secret",
        "TOKEN",
        "api_key",
        "ApiKey",
        "toKen",
        "=",
        ": ",
        " = ",
        '"',
        "'",
        " ",
    ),
    *(
        "\n",
        "é😀",
        "seven77",
        "eight888",
        "a.b/c+d=",
        "AKIA",
        "X" * 11,
        "Z9" * 6,
        "0f" * 15,
        "a",
        "9",
    ),
]


@pytest.fixture(scope="module")
def model(spark):
    return RandomnessModel.train(
        build_labelled_samples(
            corpus(spark, [generate_text(seed, 2000) for seed in range(10)])
        )
    )


def find_secret_spans(spark, model, texts):
    spans_per_doc = collect_by_id(scan_secrets(corpus(spark, texts), model), "secrets")
    return [
        [(span.kind, span.start, span.end) for span in spans] for spans in spans_per_doc
    ]


def test_known_formats_match_reference_regex_search(spark, model):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(FRAGMENTS, k=40)) for _ in range(300)),
    ]
    texts += ["token=secret=abc", "token=token:abcdefgh", "é token=abcdefgh " * 20_000]
    spans_per_doc = [
        [span for span in spans if span[0] != "random"]
        for spans in find_secret_spans(spark, model, texts)
    ]
    assert spans_per_doc == [
        brute_force.find_secrets_by_pattern(text) for text in texts
    ]
    assert {span[0] for spans in spans_per_doc for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_flags_held_out_keys_but_not_identifiers(spark, model):
    rng = random.Random(2)
    alphabets = [
        string.ascii_letters + string.digits,
        string.hexdigits[:16],
        string.ascii_uppercase + string.digits,
    ]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(20, 31)))
        for alphabet in alphabets * 100
    ]
    word_lists = [
        generate_text(seed, 6).replace(".", "").split() for seed in range(100, 200)
    ]
    identifiers = [
        name
        for words in word_lists
        for name in ("_".join(words), "".join(map(str.title, words)), "".join(words))
    ]
    identifiers += [
        "getUserAccountByIdentifier",
        "internationalization",
        "/usr/local/share/fonts",
        "4111111111111111",
    ]
    flagged = [
        bool(spans)
        for spans in find_secret_spans(
            spark, model, [f"use {token} here" for token in keys + identifiers]
        )
    ]
    assert sum(flagged[: len(keys)]) >= 0.97 * len(keys)
    assert not any(flagged[len(keys) :])


def test_model_flags_standalone_and_assigned_keys_but_not_placeholders(spark, model):
    key = "q8Zr4LmW0xTb7KdV2nYs"
    assert find_secret_spans(
        spark, model, [f"😀 {key} token={key} token=put_a_token_here"]
    ) == [
        [("random", 2, 22), ("assign", 23, 49), ("random", 29, 49), ("assign", 50, 72)]
    ]


def test_model_learns_randomness_from_training_labels(spark):
    samples = [("xy" * 50, True), ("uv" * 50, False), (None, True), ("uv" * 500, None)]
    model = RandomnessModel.train(
        make_df(spark, "sample string, is_random boolean", samples)
    )
    spans_per_doc = find_secret_spans(
        spark, model, ["xy" * 8, "uv" * 8, "xy" * 200_000]
    )
    assert spans_per_doc == [[("random", 0, 16)], [], [("random", 0, 400_000)]]


def test_scan_preserves_rows_without_shuffle(spark, model):
    docs = with_conflicting_columns(
        corpus(spark, ["token=abcdefgh"] * 3, [None, 1, 1]), "secrets"
    )
    scanned_df = scan_secrets(docs, model)
    assert physical_plan(scanned_df).count("Exchange") == physical_plan(docs).count(
        "Exchange"
    )
    assert "Python" not in physical_plan(scanned_df)
    assert collect_by_id(scanned_df, "secrets") == [[(0, 14, "assign", None)]] * 3
    assert_extra_columns_preserved(scanned_df)


def test_model_trained_on_empty_input_flags_nothing(spark):
    empty_model = RandomnessModel.train(build_labelled_samples(corpus(spark, [])))
    assert find_secret_spans(spark, empty_model, ["q8Zr4LmW0xTb7KdV2nYs"]) == [[]]
    assert find_secret_spans(spark, empty_model, []) == []
