"""Per-stage and end-to-end pipeline tests. The low-quality text and the benchmark item are synthetic."""

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from pithead.llm.queries import PIECE_MODEL, tokenizer_path
from tests.builders import make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    collect_by_id,
    corpus,
    generate_text,
    with_conflicting_columns,
)

CLEAN_TEXTS = [generate_text(seed, 300) for seed in range(30)]
FOOTER = generate_text(100, 6)
QUESTION = generate_text(101, 40)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write input tables with clean texts (half with a footer), spam, a footer-padded duplicate and a benchmark leak."""
    folder = tmp_path_factory.mktemp("corpus")
    texts = [
        f"{text}\n{FOOTER}" if index % 2 else text
        for index, text in enumerate(CLEAN_TEXTS)
    ]
    texts += [
        CLEAN_TEXTS[0].upper().replace(" ", "!! "),
        "\n".join([CLEAN_TEXTS[2], *[FOOTER] * 40]),
    ]
    texts += [f"{generate_text(40, 200)} {QUESTION}"]
    tables = {
        "documents": corpus(spark, texts),
        "labels": make_df(
            spark,
            "doc_id bigint, quality int",
            [*((n, 1) for n in range(12)), (12, None), (30, 0)],
        ),
        "benchmark": make_df(spark, "item_id bigint, text string", [(1, QUESTION)]),
    }
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_pipeline_outputs_only_clean_text(spark, folder):
    tokenizer = SentencePieceProcessor(model_file=str(tokenizer_path(PIECE_MODEL)))
    result = collect_by_id(corpus_pipeline.run(spark, folder), "doc_id", "token_ids")
    assert [
        (doc_id, tokenizer.decode(token_ids)) for doc_id, token_ids in result
    ] == list(enumerate(CLEAN_TEXTS))


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_filter_stages_preserve_input_schema_for_edge_case_rows(
    spark, folder, name, stage
):
    texts = [*CLEAN_TEXTS[:12], *EDGE_CASE_TEXTS, CLEAN_TEXTS[0], CLEAN_TEXTS[20]]
    ids = [*range(12 + len(EDGE_CASE_TEXTS)), 0, None]
    langs = [None if index % 5 == 0 else "xx" for index in range(len(texts))]
    docs_df = with_conflicting_columns(
        corpus(spark, texts, ids, langs),
        "n_lines",
        "n_dropped",
        "keep",
        "contaminated",
        "spans",
    )
    filtered_df = stage(spark, docs_df, folder)
    assert filtered_df.dtypes == docs_df.dtypes
    assert {None, *range(12)} <= set(collect_by_id(filtered_df, "doc_id"))
    assert_extra_columns_preserved(filtered_df)


def test_boilerplate_removal_recomputes_character_count(spark, folder):
    docs_df = corpus(spark, [f"é{number}\n{FOOTER}" for number in range(10)] + [None])
    assert collect_by_id(
        corpus_pipeline.cut_boilerplate(spark, docs_df, folder), "n_chars"
    ) == [2] * 10 + [None]


def test_all_stages_handle_empty_corpus(spark, folder):
    docs_df = corpus(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs_df, folder).collect() == []
