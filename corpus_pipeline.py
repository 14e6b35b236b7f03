"""Convert raw documents to token ids: filter by quality, remove boilerplate, deduplicate, decontaminate and tokenise.

Each stage takes the previous stage's output and the directory containing the `labels` and `benchmark` tables. All
stages but the last preserve their input columns, including any extra ones. Every stage accepts nulls, duplicate rows
and empty tables, and treats null text as empty.
"""

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from pithead.llm.decontamination import drop_contaminated
from pithead.llm.line_dedup import remove_frequent_lines
from pithead.llm.quality import drop_low_quality
from pithead.llm.queries import (
    PIECE_MODEL,
    read_corpus_table,
    tokenizer_path,
    trusted_ids,
)
from pithead.llm.scratch import materialize_to_scratch, working_tables
from pithead.llm.sentence_pieces import SentencePieces
from pithead.llm.simhash import drop_near_duplicates
from pithead.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality model trained on those labelled as good.

    Languages without such labels are not filtered.
    """
    return drop_low_quality(docs, trusted_ids(spark, sf_dir))


def cut_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in 10 or more documents and recompute `n_chars` for modified rows. No rows are dropped."""
    cleaned_df = remove_frequent_lines(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("rest"))
    )
    n_chars = when(col("n_dropped") > 0, length("text")).otherwise(col("rest.n_chars"))
    return cleaned_df.select(
        "text", col("rest").withField("n_chars", n_chars).alias("rest")
    ).select(
        *[
            col("text") if name == "text" else col("rest")[name].alias(name)
            for name in docs.columns
        ]
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of SimHash near-duplicates. Empty texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words are covered by 13-grams from the benchmark."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document with SentencePiece and return `doc_id`, `lang`, `source`, `n_tokens` and `token_ids`."""
    encoded_df = SentencePieces(spark, tokenizer_path(PIECE_MODEL)).encode(docs)
    return encoded_df.select("doc_id", "lang", "source", "n_tokens", "token_ids")


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", cut_boilerplate),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("sentencepiece_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each intermediate result is materialized as Parquet and deleted once the next stage has consumed it.
    """
    docs = read_corpus_table(spark, sf_dir)
    with ExitStack() as cleanup_stack:
        for _, stage in STAGES[:-1]:
            with cleanup_stack.pop_all():
                materialize = cleanup_stack.enter_context(working_tables(spark))
                docs = materialize(stage(spark, docs, sf_dir))
        stage_name, last_stage = STAGES[-1]
        return materialize_to_scratch(last_stage(spark, docs, sf_dir), stage_name)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables",
        help="the folder that holds documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the token ids")
    given = parser.parse_args()
    run(build_session(), given.tables).write.parquet(given.output)
