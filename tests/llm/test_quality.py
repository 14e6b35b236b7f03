"""Test the language model against a reference model, and the filter on held-out texts. Low-quality texts are synthetic."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftright

from pithead.llm.quality import (
    apply_perplexity_limits,
    classify_quality,
    drop_low_quality,
    score_documents,
    train_language_model,
)
from tests.builders import make_df
from tests.llm.brute_force import KneserNey
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    collect_by_id,
    corpus,
    generate_text,
    with_conflicting_columns,
)

OTHER_SYLLABLES = ("zü", "qua", "ix", "öl", "vy", "jem", "ß")


def make_low_quality_variants(text):
    words = text.split()
    repetitive_text = " ".join(word for word in words[:8] for _ in range(25))
    return [
        " | ".join(words),
        "!! ".join(words).upper(),
        "$$$ ".join(words),
        repetitive_text,
    ]


def make_ids_df(spark, ids):
    return make_df(spark, "doc_id bigint", [(doc_id,) for doc_id in ids])


@pytest.mark.parametrize("order", [1, 3, 5])
def test_perplexities_match_reference_model(spark, order):
    trusted_texts = {
        "xx": [generate_text(seed, 300) for seed in range(8)],
        None: ["tiny", "", None],
        "unseen": [],
    }
    train_rows = [
        (text, lang) for lang, texts in trusted_texts.items() for text in texts
    ]
    eval_rows = [
        (text, lang)
        for lang in trusted_texts
        for text in [
            *EDGE_CASE_TEXTS,
            generate_text(0, 300),
            *make_low_quality_variants(generate_text(9, 30)),
            "in 1984",
        ]
    ]
    model = train_language_model(
        corpus(
            spark, [row[0] for row in train_rows], langs=[row[1] for row in train_rows]
        ),
        order,
    )
    docs_df = corpus(
        spark, [text for text, _ in eval_rows], langs=[lang for _, lang in eval_rows]
    )
    reference_models = {
        lang: KneserNey(texts, order) for lang, texts in trusted_texts.items()
    }
    expected = [reference_models[lang].perplexity(text) for text, lang in eval_rows]
    assert collect_by_id(
        score_documents(docs_df, model, block_bytes=3000), "perplexity"
    ) == pytest.approx(expected, rel=1e-5)


def test_probabilities_sum_to_one_for_each_context(spark):
    model = train_language_model(
        corpus(spark, [generate_text(seed, 200) for seed in range(5)]), order=3
    )
    contexts = [b"ka", b"a ", b"?a", b"??", b"\xff\xff"]
    ngrams = [
        ("xx", int.from_bytes(context + bytes([byte])))
        for context in contexts
        for byte in range(256)
    ]
    probabilities_df = model.probabilities(
        make_df(spark, "lang string, gram bigint", ngrams)
    )
    totals = (
        probabilities_df.groupBy(shiftright("gram", 8)).sum("probability").collect()
    )
    assert [total for _, total in totals] == pytest.approx([1] * len(contexts))


def test_keeps_held_out_prose_and_rejects_low_quality_text_in_each_language(spark):
    texts, langs, is_clean = [], [], []
    for lang, syllable_args in (("xx", ()), ("yy", (OTHER_SYLLABLES,))):
        clean_texts = [
            generate_text(seed, 5 + 7 * seed, *syllable_args) for seed in range(60)
        ]
        spam_texts = [
            text
            for seed in range(3)
            for text in make_low_quality_variants(
                generate_text(100 + seed, 150, *syllable_args)
            )
        ]
        texts, langs, is_clean = (
            [*texts, *clean_texts, *spam_texts],
            langs + [lang] * 72,
            is_clean + [True] * 60 + [False] * 12,
        )
    trusted_ids_df = make_ids_df(
        spark, [index for index in range(0, len(texts), 3) if is_clean[index]]
    )
    assert (
        collect_by_id(
            classify_quality(corpus(spark, texts, langs=langs), trusted_ids_df), "keep"
        )
        == is_clean
    )


def test_perplexity_limit_uses_per_language_quantile_of_held_out_trusted_texts(spark):
    rows = [(index, "a", 1000, float(index + 1), True) for index in range(11)] + [
        (-1, "a", 1000, 50.0, False)
    ]
    rows += [
        (11, None, 1000, 2.0, True),
        (12, None, 1000, 20.0, False),
        (13, None, 1000, 20.0, False),
    ]
    rows += [(14, None, 1000, 500.0, False), (15, "unseen", 1000, 256.0, False)]
    scores_df = make_df(
        spark,
        "doc_id bigint, lang string, n_symbols bigint, perplexity double, trusted boolean",
        rows,
    )
    classified_df = apply_perplexity_limits(
        scores_df, scores_df.filter("trusted"), trusted_quantile=0.9, margin=2
    )
    assert collect_by_id(classified_df, "perplexity_limit") == pytest.approx(
        [20] * 12 + [4] * 4 + [512], rel=2e-3
    )
    assert collect_by_id(classified_df.filter("NOT keep"), "doc_id") == [-1, 12, 13, 14]


def test_short_texts_use_limit_from_trusted_texts_of_similar_length(spark):
    schema = "doc_id bigint, lang string, n_symbols bigint, perplexity double"
    held_out_df = make_df(
        spark,
        schema,
        [(0, "a", 1000, 4.0)] * 20 + [(0, "a", 20, 8.0), (0, "a", 100, 2.0)],
    )
    doc_stats = [
        (18, 157.0),
        (16, 11.0),
        (63, 11.0),
        (64, 11.0),
        (5, 11.0),
        (5, 13.0),
        (9000, 5.0),
        (1, 900.0),
    ]
    classified_df = apply_perplexity_limits(
        make_df(
            spark, schema, [(index, "a", *row) for index, row in enumerate(doc_stats)]
        ),
        held_out_df,
    )
    assert collect_by_id(classified_df, "perplexity_limit") == pytest.approx(
        [12, 12, 12, 6, 12, 12, 6, 12], rel=2e-3
    )
    assert collect_by_id(classified_df.filter("NOT keep"), "doc_id") == [0, 3, 5]


def test_rejects_low_quality_text_even_when_it_dominates_a_language(spark):
    clean_texts = [generate_text(seed, 150) for seed in range(20)]
    duplicate_spam = [make_low_quality_variants(generate_text(100, 150))[0]] * 40
    distinct_spam = [
        make_low_quality_variants(generate_text(200 + seed, 150))[0]
        for seed in range(40)
    ]
    docs_df = corpus(
        spark,
        [*clean_texts, *duplicate_spam, *clean_texts, *distinct_spam],
        langs=["xx"] * 60 + ["yy"] * 60,
    )
    classified_df = classify_quality(
        docs_df, make_ids_df(spark, [*range(10), *range(60, 70)])
    )
    assert collect_by_id(classified_df, "keep") == ([True] * 20 + [False] * 40) * 2
    assert len(set(collect_by_id(classified_df, "perplexity_limit"))) == 1


def test_drop_low_quality_preserves_columns_and_distinguishes_documents_with_same_id(
    spark,
):
    clean_texts = [generate_text(seed, 200) for seed in range(12)]
    spam = make_low_quality_variants(generate_text(99, 200))[1]
    texts = [
        *clean_texts,
        generate_text(50, 150_000),
        None,
        "",
        clean_texts[0],
        spam,
        spam,
    ]
    ids = [*range(15), 0, 1, None]
    docs_df = with_conflicting_columns(
        corpus(spark, texts, ids), "keep", "perplexity", "trusted", "gram"
    )
    filtered_df = drop_low_quality(
        docs_df, make_ids_df(spark, [2, 3, 4, 5, 5, None, 404])
    )
    assert filtered_df.columns == docs_df.columns
    assert collect_by_id(filtered_df, "text") == [clean_texts[0], *texts[:15]]
    assert_extra_columns_preserved(filtered_df)


def test_empty_trusted_set_keeps_all_rows_and_empty_corpus_returns_no_rows(spark):
    empty_ids_df = make_ids_df(spark, [])
    classified_df = classify_quality(
        corpus(spark, ["some text", "%%% " * 90]), empty_ids_df
    )
    assert (
        collect_by_id(classified_df, F.round("perplexity"), "keep") == [(256, True)] * 2
    )
    assert classify_quality(corpus(spark, []), empty_ids_df).collect() == []
