"""Exact substring deduplication (Lee et al., 2022) with a distributed, sparse suffix array."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    inline,
    lit,
    octet_length,
    rank,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
)

from pithead.llm.arrays import is_run_start
from pithead.llm.documents import document_key, text_or_empty, join_document_results
from pithead.llm.expressions import let, remove_spans
from pithead.llm.multikey_sort import multikey_quicksort, to_padded_matrix
from pithead.llm.scratch import materialize_to_scratch, working_tables
from pithead.llm.suffix_sampling import sample_suffixes
from pithead.operators.joins import skew_aware_join
from pithead.storage import Stage

SUFFIXES_PER_BUCKET = 120_000
MAX_WINDOW_BYTES = 1024
WINDOW_RESULT_SCHEMA = (
    "doc_id long, text_hash long, first int, last int, content binary"
)


def remove_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 100,
    suffixes_per_bucket: int = SUFFIXES_PER_BUCKET,
) -> DataFrame:
    """Add `removed_spans` (see `repeated_spans`) and `kept_bytes` (the remaining text) to every row of `docs`.

    `kept_bytes` is binary because a span can split a multi-byte character. Null text is treated as empty. Duplicate
    rows are all kept and get the same result; they do not count as repeats of each other.
    """
    annotated_df = join_document_results(
        docs, repeated_spans(docs, min_bytes, suffixes_per_bucket)
    )
    annotated_df = annotated_df.withColumn(
        "removed_spans", coalesce("removed_spans", array())
    )
    return annotated_df.withColumn(
        "kept_bytes", remove_spans(text_or_empty(), col("removed_spans"))
    )


def repeated_spans(
    docs: DataFrame,
    min_bytes: int = 100,
    suffixes_per_bucket: int = SUFFIXES_PER_BUCKET,
) -> DataFrame:
    """Return `removed_spans`, the maximal byte ranges covered by repeated windows, for each `document` that has any.

    A window is a substring of `min_bytes` bytes. It is repeated if it also occurs earlier in the same text or in one
    with a smaller `doc_id`. Null ids sort first, and ties are broken by text hash.

    Suffixes are range-partitioned into buckets by leading bytes and then corpus position, so identical suffixes can
    span many buckets. Repeats are first found within each bucket. First occurrences that match the bucket's lowest
    or highest suffix are then compared across bucket boundaries.
    """
    if not 1 <= min_bytes <= MAX_WINDOW_BYTES:
        raise ValueError(f"A window must have between 1 and {MAX_WINDOW_BYTES} bytes")
    with working_tables(docs.sparkSession) as stage:
        duplicates_df = _find_exact_duplicate_runs(docs, min_bytes, stage)
        runs_df = stage(
            sample_suffixes(docs, min_bytes).join(
                duplicates_df, "document", "left_anti"
            )
        )
        anchored_df = runs_df.filter(col("anchor").isNotNull())
        periodic_df = runs_df.filter(col("anchor").isNull())
        num_buckets = max(1, math.ceil(anchored_df.count() / suffixes_per_bucket))
        repeats_df = _find_repeated_runs(
            _extract_suffixes(docs, anchored_df, min_bytes),
            num_buckets,
            min_bytes,
            stage,
        )
        known_repeats_df = (
            periodic_df.drop("anchor")
            .union(duplicates_df)
            .select("document.*", "first", "last")
        )
        return materialize_to_scratch(
            _merge_runs_into_spans(repeats_df.union(known_repeats_df), min_bytes),
            "repeated-spans",
        )


def _find_exact_duplicate_runs(
    docs: DataFrame, window_size: int, stage: Stage
) -> DataFrame:
    """Return one run covering all windows of each `document` that duplicates an earlier text. No sort is needed."""
    last_start = (octet_length("text") - window_size).alias("last")
    digests_df = docs.select(
        document_key().alias("document"),
        last_start,
        unhex(sha2("text", 256)).alias("digest"),
    )
    digests_df = stage(digests_df.filter(col("last") >= 0))
    originals_df = digests_df.groupBy("digest").agg(F.min("document").alias("original"))
    duplicates_df = skew_aware_join(digests_df, originals_df, ["digest"]).filter(
        col("document") != col("original")
    )
    return stage(duplicates_df.select("document", lit(0).alias("first"), "last"))


def _find_repeated_runs(
    suffixes_df: DataFrame, num_buckets: int, window_size: int, stage: Stage
) -> DataFrame:
    """Find runs of repeated windows in `suffixes_df`, both within and across buckets."""

    def classify_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if bucket := list(batches):
            yield from _classify_windows(pa.concat_batches(bucket), window_size)

    partitioned_df = suffixes_df.repartitionByRange(
        num_buckets, "suffix", "doc_id", "text_hash", "anchor"
    )
    results_df = stage(partitioned_df.mapInArrow(classify_bucket, WINDOW_RESULT_SCHEMA))
    occurrence_rank = rank().over(
        Window.partitionBy("content").orderBy("doc_id", "text_hash", "first")
    )
    cross_bucket_df = (
        results_df.filter(col("content").isNotNull())
        .withColumn("seniority", occurrence_rank)
        .filter("seniority > 1")
    )
    return (
        results_df.filter(col("content").isNull())
        .union(cross_bucket_df.drop("seniority"))
        .drop("content")
    )


def _extract_suffixes(
    docs: DataFrame, runs_df: DataFrame, window_size: int
) -> DataFrame:
    """Extract the bytes covered by each run of windows, split at the anchor into `before` and `suffix`."""

    def split_at_anchor(content: Column, run: Column) -> Column:
        return struct(
            run["anchor"].alias("anchor"),
            substring(content, run["first"] + 1, run["anchor"] - run["first"]).alias(
                "before"
            ),
            substring(
                content, run["anchor"] + 1, run["last"] + window_size - run["anchor"]
            ).alias("suffix"),
        )

    doc_runs_df = runs_df.groupBy("document").agg(
        collect_list(struct("anchor", "first", "last")).alias("runs")
    )
    suffixes = let(
        col("text").cast("binary"),
        lambda content: transform("runs", lambda run: split_at_anchor(content, run)),
    )
    joined_df = docs.select(document_key().alias("document"), "text").join(
        doc_runs_df, "document"
    )
    return joined_df.select("document.*", inline(suffixes))


def _classify_windows(
    bucket: pa.RecordBatch, window_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield a bucket's runs of repeated windows, plus windows that may occur in other buckets (with `content` set).

    Two windows that start `prefix_len` bytes before their anchors are equal if their suffixes share the first
    `window_size - prefix_len` bytes and their reversed prefixes share the first `prefix_len`. Rows that satisfy
    either condition are contiguous in the corresponding sort order.
    """
    bucket, positions = _sort_by_corpus_order(bucket)
    anchors = bucket["anchor"].to_numpy()
    num_rows = len(bucket)
    max_prefix_lens = pc.binary_length(bucket["before"]).to_numpy()
    min_prefix_lens = window_size - pc.binary_length(bucket["suffix"]).to_numpy()
    suffix_order, suffix_lcp = multikey_quicksort(to_padded_matrix(bucket["suffix"]))
    prefix_order, prefix_lcp = multikey_quicksort(
        to_padded_matrix(pc.binary_reverse(bucket["before"]))
    )
    suffix_rank = np.argsort(suffix_order)
    prefix_rank = np.argsort(prefix_order)

    def build_result_batch(
        rows: np.ndarray, first: np.ndarray, last: np.ndarray, content: pa.Array
    ) -> pa.RecordBatch:
        columns = {
            "first": first.astype(np.int32),
            "last": last.astype(np.int32),
            "content": content,
        }
        return pa.record_batch(
            {name: bucket[name].take(rows) for name in ("doc_id", "text_hash")}
            | columns
        )

    repeat_mask = np.zeros((max_prefix_lens.max() + 3, num_rows), np.int8)
    for prefix_len in range(max_prefix_lens.max() + 1):
        rows = np.flatnonzero(
            (min_prefix_lens <= prefix_len) & (prefix_len <= max_prefix_lens)
        )
        suffix_groups = np.cumsum(suffix_lcp < window_size - prefix_len)
        prefix_groups = np.cumsum(prefix_lcp < prefix_len)
        window_keys = (
            suffix_groups[suffix_rank[rows]] * (num_rows + 1)
            + prefix_groups[prefix_rank[rows]]
        )
        key_order = np.argsort(window_keys)
        rows, is_group_start = rows[key_order], is_run_start(window_keys[key_order])
        is_repeat = (
            positions[rows]
            > np.minimum.reduceat(positions[rows], np.flatnonzero(is_group_start))[
                np.cumsum(is_group_start) - 1
            ]
        )
        repeat_mask[prefix_len + 1, rows[is_repeat]] = 1

        groups = suffix_groups[suffix_rank[rows]]
        if len(
            rows := rows[
                ~is_repeat
                & ((groups == suffix_groups[0]) | (groups == suffix_groups[-1]))
            ]
        ):
            before = pc.binary_slice(
                pc.binary_reverse(bucket["before"].take(rows)), 0, prefix_len
            )
            after = pc.binary_slice(
                bucket["suffix"].take(rows), 0, window_size - prefix_len
            )
            content = pc.binary_join_element_wise(
                pc.binary_reverse(before), after, pa.scalar(b"", after.type)
            )
            yield build_result_batch(
                rows, anchors[rows] - prefix_len, anchors[rows] - prefix_len, content
            )

    transitions = np.diff(repeat_mask, axis=0).T
    (rows, run_starts), (_, run_ends) = np.nonzero(transitions == 1), np.nonzero(
        transitions == -1
    )
    yield build_result_batch(
        rows,
        anchors[rows] - run_ends + 1,
        anchors[rows] - run_starts,
        pa.nulls(len(rows), pa.binary()),
    )


def _sort_by_corpus_order(bucket: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
    """Sort suffixes by corpus position and return them with their dense ranks. Duplicate rows share a rank."""
    sort_cols = ("doc_id", "text_hash", "anchor")
    bucket = bucket.sort_by(
        [(name, "ascending") for name in sort_cols], null_placement="at_start"
    )
    columns = [
        bucket["doc_id"].is_null(),
        *(bucket[name].fill_null(0) for name in sort_cols),
    ]
    is_new_position = np.logical_or.reduce(
        [is_run_start(column.to_numpy(zero_copy_only=False)) for column in columns]
    )
    return bucket, np.cumsum(is_new_position)


def _merge_runs_into_spans(runs_df: DataFrame, window_size: int) -> DataFrame:
    """Merge each document's overlapping or adjacent runs into byte spans. A document has fewer runs than bytes."""
    window_spec = Window.partitionBy("doc_id", "text_hash").orderBy("first", "last")
    prev_max_end = F.max(col("last") + window_size).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs_df.withColumn("opens", col("first") > prev_max_end)
        .withColumn("span", count_if("opens").over(window_spec))
        .groupBy("doc_id", "text_hash", "span")
        .agg(
            struct(
                F.min("first").alias("start"),
                (F.max("last") + window_size).alias("end"),
            ).alias("bounds")
        )
        .groupBy("doc_id", "text_hash")
        .agg(sort_array(collect_list("bounds")).alias("removed_spans"))
        .select(struct("doc_id", "text_hash").alias("document"), "removed_spans")
    )
