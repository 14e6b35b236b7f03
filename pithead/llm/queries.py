"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

Where an operator returns texts or spans, the query reports their digests, which are easy to compare between runs.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from pithead.llm.byte_pairs import BytePairEncoder
from pithead.llm.decontamination import find_contamination
from pithead.llm.documents import text_or_empty
from pithead.llm.line_dedup import remove_frequent_lines
from pithead.llm.quality import classify_quality
from pithead.llm.secret_scan import (
    FORMAT_KINDS,
    RandomnessModel,
    build_labelled_samples,
    scan_secrets,
)
from pithead.llm.sentence_pieces import SentencePieces
from pithead.llm.sharding import assign_shards
from pithead.llm.simhash import near_duplicate_groups
from pithead.llm.suffix_dedup import remove_repeated_spans
from pithead.llm.token_shards import write_token_shards
from pithead.storage import create_scratch_folder

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_RANKS = "byte_bpe_50k.tiktoken"


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read `<corpus_dir>/<table_name>.parquet`, where the table is `documents`, `labels` or `benchmark`."""
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def trusted_ids(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the `doc_id`s labelled as high quality."""
    return (
        read_corpus_table(spark, corpus_dir, "labels")
        .filter(col("quality") == 1)
        .select("doc_id")
    )


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Resolve a vocabulary file in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    if not (base_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"Pass the folder that holds {filename}, or set TOKENIZER_DIR."
        )
    return Path(base_dir, filename)


def piece_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    tokenizer = SentencePieces(spark, tokenizer_path(PIECE_MODEL, tokenizer_dir))
    encoded_docs = tokenizer.encode_and_verify(read_corpus_table(spark, sf_dir))
    return encoded_docs.select("doc_id", "n_tokens", "token_ids", "round_trip")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's perplexity and `keep` flag under a 5-gram model trained on the trusted documents."""
    classified_docs = classify_quality(
        read_corpus_table(spark, sf_dir), trusted_ids(spark, sf_dir)
    )
    return classified_docs.select(
        "doc_id",
        "lang",
        "trusted",
        "n_symbols",
        "perplexity",
        "perplexity_limit",
        "keep",
    )


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash over 4-word shingles and the smallest id in its connected component.

    Two documents are connected if the Hamming distance between their fingerprints is at most 4.
    """
    groups = near_duplicate_groups(
        read_corpus_table(spark, sf_dir), shingle_words=4, max_distance=4
    )
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards balanced by byte size. `grown_shard` is always null."""
    docs_with_checksum = read_corpus_table(spark, sf_dir).withColumn(
        "text_crc32", crc32(text_or_empty().cast("binary"))
    )
    return assign_shards(docs_with_checksum, shards=24).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def boilerplate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop lines found in at least 10 documents, and report each document's line counts and cleaned-text digest."""
    cleaned_docs = remove_frequent_lines(
        read_corpus_table(spark, sf_dir), min_documents=10, min_length=1
    )
    return cleaned_docs.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def training_sequences(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus to scratch as shuffled sequences of 2,048 tokens, and return the index of the files."""
    encoder = BytePairEncoder(tokenizer_path(BYTE_PAIR_RANKS, tokenizer_dir))
    output_dir = create_scratch_folder(spark, "token-shards")
    return write_token_shards(
        read_corpus_table(spark, sf_dir), output_dir, encoder, key="epoch-0"
    ).index(spark)


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many of each document's words are covered by benchmark 13-grams, and which items they match."""
    contamination = find_contamination(
        read_corpus_table(spark, sf_dir), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_span_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many bytes substring deduplication removes from each document, and the digest of the remainder.

    A byte is removed if it is part of a 100-byte substring that also starts at an earlier position in the corpus.
    """
    cleaned_docs = remove_repeated_spans(
        read_corpus_table(spark, sf_dir), min_bytes=100
    )
    n_removed = aggregate(
        "removed_spans", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return cleaned_docs.select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        n_removed.cast("long").alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's secrets as `kind:start:end`, with counts and a digest of the known-format matches."""

    def serialize_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    docs = read_corpus_table(spark, sf_dir)
    return scan_secrets(
        docs, RandomnessModel.train(build_labelled_samples(docs))
    ).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in FORMAT_KINDS
        ],
        sha2(serialize_spans(filter_by_kind(*FORMAT_KINDS)), 256).alias("base_sha256"),
        serialize_spans(col("secrets")).alias("spans"),
    )
