"""Check the queries on the sample tables against reference SQL or brute-force implementations."""

import hashlib
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from pithead.llm import queries
from pithead.plain_sql import load_sql
from tests.comparison import assert_same_table
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id


@pytest.fixture(scope="module")
def tables(sample_folder):
    return {
        name: pq.read_table(f"{sample_folder}/{name}.parquet")
        for name in ("documents", "benchmark", "labels")
    }


@pytest.fixture(scope="module")
def texts(tables):
    return {
        row["doc_id"]: row["text"] or ""
        for row in tables["documents"].sort_by("doc_id").to_pylist()
    }


def sha256(content):
    return hashlib.sha256(content).hexdigest()


@pytest.mark.parametrize(
    "query", [queries.boilerplate_report, queries.contamination_report]
)
def test_query_matches_reference_sql(spark, sample_folder, tables, query):
    connection = duckdb.connect()
    for name, table in tables.items():
        connection.register(name, table)
    assert_same_table(
        query(spark, sample_folder), pa.table(connection.sql(load_sql(query.__name__)))
    )


def test_piece_round_trip(spark, sample_folder, texts):
    reference_tokenizer = SentencePieceProcessor(
        model_file=str(queries.tokenizer_path(queries.PIECE_MODEL))
    )
    result = collect_by_id(
        queries.piece_round_trip(spark, sample_folder), "token_ids", "round_trip"
    )
    assert result == [
        (reference_tokenizer.encode(text), True) for text in texts.values()
    ]


def test_quality_verdicts_match_labels(spark, sample_folder, tables, texts):
    predictions = dict(
        collect_by_id(queries.quality_verdicts(spark, sample_folder), "doc_id", "keep")
    )
    labels = tables["labels"].to_pylist()
    assert list(predictions) == list(texts)
    assert sum(
        predictions[label["doc_id"]] == label["quality"] for label in labels
    ) >= 0.97 * len(labels)


def test_simhash_components(spark, sample_folder, texts):
    hashes = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    roots = brute_force.roots(hashes, brute_force.find_near_duplicate_pairs(hashes, 4))
    result = collect_by_id(
        queries.simhash_components(spark, sample_folder), "fingerprint", "component_id"
    )
    assert result == [(f"{hashes[doc_id]:016x}", roots[doc_id]) for doc_id in texts]


def test_balanced_shards(spark, sample_folder, texts):
    sharded_df = queries.balanced_shards(spark, sample_folder)
    contents = [text.encode() for text in texts.values()]
    assert collect_by_id(sharded_df, "size", "text_crc32") == [
        (len(content) + 8, zlib.crc32(content)) for content in contents
    ]
    assert set(collect_by_id(sharded_df, "shard")) == set(range(24))


def test_training_sequences_cover_all_documents(spark, sample_folder, texts):
    index = queries.training_sequences(spark, sample_folder).collect()
    assert sorted(row.slot for row in index) == list(range(len(index)))
    assert {doc_id for row in index for doc_id in row.doc_ids} == set(texts)


def test_repeated_span_report(spark, sample_folder, texts):
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes),
        )
        for text, (spans, kept_bytes) in zip(
            texts.values(), brute_force.remove_duplicate_substrings(texts.values(), 100)
        )
    ]
    report_df = queries.repeated_span_report(spark, sample_folder)
    assert (
        collect_by_id(report_df, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )


def test_secret_report(spark, sample_folder, texts):
    report_rows = (
        queries.secret_report(spark, sample_folder).orderBy("doc_id").collect()
    )
    for row, text in zip(report_rows, texts.values(), strict=True):
        spans = brute_force.find_secrets_by_pattern(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row.base_sha256 == sha256(",".join(serialized_spans).encode())
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
        assert set(serialized_spans) <= set(row.spans.split(","))
