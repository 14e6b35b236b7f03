import re
import statistics
from collections import Counter

import pytest
from pyspark.sql.functions import col

from pithead.llm import fingerprints
from pithead.llm.fingerprints import (
    SUBSET_SPARSITIES,
    build_lexicon,
    fingerprint_documents,
    fingerprint_similarity,
)
from pithead.session import session_settings
from tests.builders import make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    corpus,
    physical_plan,
    generate_text,
    with_conflicting_columns,
)

TEXTS = [generate_text(seed, 400) for seed in range(60)]


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(corpus(spark, TEXTS))


def compute_similarities(spark, pairs):
    pairs_df = make_df(
        spark,
        "doc_id bigint, a string, b string",
        [(index, *pair) for index, pair in enumerate(pairs)],
    )
    return collect_by_id(pairs_df, fingerprint_similarity(col("a"), col("b")))


def test_lexicon_contains_terms_within_idf_range(lexicon):
    doc_freqs = Counter(
        term for text in TEXTS for term in set(re.findall(r"\w+", text))
    )
    expected_terms = {
        term for term, doc_freq in doc_freqs.items() if 60**0.2 <= doc_freq <= 60**0.8
    }
    assert {row.term for row in lexicon.collect()} == expected_terms
    assert 100 < len(expected_terms) < len(doc_freqs)


def test_exact_duplicates_do_not_change_lexicon(spark, lexicon):
    result_df = build_lexicon(corpus(spark, TEXTS + [TEXTS[0]] * 30))
    assert set(result_df.collect()) == set(lexicon.collect())


def test_near_duplicates_stay_similar_when_their_terms_are_too_frequent_for_lexicon(
    spark,
):
    near_duplicates = [f"{TEXTS[0]} {number}" for number in range(45)]
    docs_df = corpus(
        spark,
        [*TEXTS, *near_duplicates, TEXTS[0].upper(), "nothing known", "?!", "..."],
    )
    term_counts, signatures = zip(
        *collect_by_id(
            fingerprint_documents(docs_df, build_lexicon(docs_df)),
            "n_terms",
            "fingerprint",
        )
    )
    *near_duplicate_scores, uppercase_score, unrelated_score = compute_similarities(
        spark, [(signatures[0], other) for other in signatures[60:-2]]
    )
    assert set(term_counts[60:]) == {0}
    assert min(near_duplicate_scores) > 0.5
    assert (uppercase_score, unrelated_score) == (1, 0)
    assert signatures[-2] != signatures[-1]


def test_fingerprint_depends_only_on_lexicon_term_set_when_nonempty(spark):
    lexicon_df = make_df(spark, "term string", [("red",), ("green",), ("blue",)])
    texts = [
        "red green",
        "The GREEN, the red; red rarity!",
        "red blue",
        "nothing known",
        "nothing else",
    ]
    result = collect_by_id(
        fingerprint_documents(corpus(spark, texts), lexicon_df),
        "n_terms",
        "fingerprint",
    )
    assert [term_count for term_count, _ in result] == [2, 2, 2, 0, 0]
    assert result[0] == result[1]
    assert len(set(result)) == 4


def test_edited_texts_are_more_similar_than_unrelated_texts(spark, lexicon):
    edited_texts = [
        f"{text[: len(text) * 9 // 10]} {generate_text(-seed - 100, 40)}"
        for seed, text in enumerate(TEXTS)
    ]
    signatures = collect_by_id(
        fingerprint_documents(corpus(spark, TEXTS + edited_texts), lexicon),
        "fingerprint",
    )
    edited_scores, unrelated_scores = (
        compute_similarities(spark, zip(signatures[:59], signatures[offset:]))
        for offset in (60, 1)
    )
    assert all(
        edited > unrelated for edited, unrelated in zip(edited_scores, unrelated_scores)
    )
    assert statistics.mean(edited_scores) > 10 * statistics.mean(unrelated_scores)


def test_very_long_texts_stay_similar_when_a_quarter_is_replaced(spark):
    lexicon_df = spark.range(200_000).select(col("id").cast("string").alias("term"))
    starts = [
        base + offset for offset in (0, 10_000) for base in range(0, 200_000, 50_000)
    ]
    texts = [" ".join(map(str, range(start, start + 40_000))) for start in starts]
    signatures = collect_by_id(
        fingerprint_documents(corpus(spark, texts), lexicon_df), "fingerprint"
    )
    assert min(compute_similarities(spark, zip(signatures, signatures[4:]))) >= 0.25
    assert max(compute_similarities(spark, zip(signatures, signatures[1:4]))) == 0


def test_similarity_ignores_dense_subsets_and_subsets_empty_in_both_texts(spark):
    assert compute_similarities(
        spark, [("a.b..", "a.b.."), ("a.b..c", "x.b.."), ("a...", "b...")]
    ) == [1, 1 / 3, 0]
    assert compute_similarities(spark, [("a.b" + ".c" * 11, "x.y" + ".c" * 11)]) == [
        11 / 12
    ]


def test_edge_case_rows_get_one_fingerprint_per_document(spark, lexicon):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 100_000),
        TEXTS[0],
        TEXTS[0],
        TEXTS[1],
        TEXTS[0],
    ]
    ids = [*range(len(EDGE_CASE_TEXTS) + 1), 90, 90, 90, None]
    docs_df = with_conflicting_columns(
        corpus(spark, texts, ids), "fingerprint", "n_terms", "code"
    )
    rows = collect_by_id(
        fingerprint_documents(docs_df, lexicon), "doc_id", "fingerprint"
    )
    assert Counter(doc_id for doc_id, _ in rows) == Counter(ids) - Counter([90])
    assert {fingerprint.count(".") for _, fingerprint in rows} == {
        len(SUBSET_SPARSITIES)
    }
    assert dict(rows)[0] == dict(rows)[1]
    assert (90, dict(rows)[None]) in rows


def test_lexicon_too_large_to_broadcast_gives_same_result(spark, lexicon, monkeypatch):
    expected = collect_by_id(
        fingerprint_documents(corpus(spark, TEXTS), lexicon), "fingerprint"
    )
    monkeypatch.setattr(fingerprints, "broadcast_if_small", lambda df: df)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = fingerprint_documents(corpus(spark, TEXTS), lexicon)
        assert not re.search("Broadcast|Python", physical_plan(result_df))
        assert collect_by_id(result_df, "fingerprint") == expected


def test_empty_corpus_returns_no_fingerprints(spark):
    empty_df = corpus(spark, [])
    assert fingerprint_documents(empty_df, build_lexicon(empty_df)).collect() == []
