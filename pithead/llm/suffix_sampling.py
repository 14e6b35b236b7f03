"""Select a subset of corpus suffixes that is sufficient to find every repeated byte window.

A window's seed is its lowest-hash short substring (a minimizer; Roberts et al., 2004), and its anchor is the seed's
start position. Identical windows have their anchor at the same offset, so only suffixes that start at anchors need
sorting. An anchor whose seed is unique in the corpus has no repeated window and is filtered out as well. Hashes are
only used to prune candidates; window equality is verified later by comparing bytes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct

from pithead.llm.arrays import to_byte_buffer, is_run_start
from pithead.llm.documents import document_key

WINDOWS_PER_BATCH = 1 << 18
POSITION_BITS = np.uint64(24)
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
ANCHOR_SCHEMA = (
    "doc_id long, text_hash long, seed long, lane long, anchor int, first int, last int"
)

# Sentinel `lane` values for a seed's first anchor in a text chunk: the seed occurs there once, or more than once.
ALONE, REPEATED = -1, -2


def sample_suffixes(docs: DataFrame, window_size: int) -> DataFrame:
    """Return each `document`'s runs of potentially repeated windows, with start offsets from `first` to `last`.

    `anchor` is the start of the run's suffix. It is null for a run inside periodic text that is already known to
    repeat the preceding bytes.

    Only one anchor per seed and text chunk is shuffled to the partition that counts the seed. The others are known
    to be non-unique and are salted via `lane`, which avoids skew when many documents share a passage. Salts depend
    on row order, so each partition is sorted first to keep them deterministic across task retries.
    """

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = to_byte_buffer(batch["text"])
            for start in range(0, len(data) - window_size + 1, WINDOWS_PER_BATCH):
                chunk = data[start : start + WINDOWS_PER_BATCH + window_size - 1]
                doc_indices, columns = _find_anchors(
                    chunk, offsets - start, window_size
                )
                yield pa.record_batch(
                    {
                        name: batch[name].take(doc_indices)
                        for name in ("doc_id", "text_hash")
                    }
                    | columns
                )

    keyed_df = docs.select(document_key().alias("document"), "text").select(
        "document.*", "text"
    )
    seed_window_spec = Window.partitionBy("seed", greatest("lane", lit(ALONE)))
    return (
        keyed_df.sortWithinPartitions("doc_id", "text_hash")
        .mapInArrow(find_anchors, ANCHOR_SCHEMA)
        .withColumn("is_shared", F.count("*").over(seed_window_spec) > 1)
        .filter(col("is_shared") | (col("lane") != ALONE))
        .select(
            struct("doc_id", "text_hash").alias("document"), "anchor", "first", "last"
        )
    )


def seed_bytes(window_size: int) -> int:
    """Return the largest power of two up to a third of the window. Longer seeds are rarer but need more anchors."""
    return 1 << max(window_size // 3, 1).bit_length() - 1


def _find_anchors(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Return the document index and anchor columns for each run of windows in `data`. Texts start at `offsets`."""
    hashes = _seed_hashes(data, seed_bytes(window_size))
    window_anchors = _sliding_argmin(hashes, window_size - seed_bytes(window_size) + 1)
    doc_indices = np.flatnonzero(
        (offsets[:-1] < len(window_anchors))
        & (offsets[1:] >= window_size)
        & (np.diff(offsets) >= window_size)
    )
    starts = np.maximum(offsets[doc_indices], 0)
    ends = np.minimum(offsets[doc_indices + 1] - window_size + 1, len(window_anchors))
    is_boundary = np.append(is_run_start(window_anchors), True)
    is_boundary[starts] = is_boundary[ends] = True
    bounds = np.flatnonzero(is_boundary)
    run_to_doc = np.searchsorted(starts, bounds[:-1], side="right") - 1
    in_doc = bounds[:-1] < np.append(ends, 0)[run_to_doc]
    doc_indices, first, last = (
        doc_indices[run_to_doc[in_doc]],
        bounds[:-1][in_doc],
        bounds[1:][in_doc] - 1,
    )
    anchors = window_anchors[first].astype(np.int64)
    seeds = hashes[anchors].view(np.int64)

    is_periodic = _repeats_previous(
        data, seeds, anchors, first, np.maximum(offsets[doc_indices], 0), window_size
    )
    is_new_run = ~is_periodic | is_run_start(is_periodic) | is_run_start(doc_indices)
    last = last[np.roll(is_new_run, -1)]
    doc_indices, seeds, anchors, first, is_periodic = (
        column[is_new_run]
        for column in (doc_indices, seeds, anchors, first, is_periodic)
    )
    salts = first.copy()
    _, first_occurrences, counts = np.unique(
        seeds, return_index=True, return_counts=True
    )
    salts[first_occurrences] = np.where(counts > 1, REPEATED, ALONE)
    salts[is_periodic] = first[is_periodic]
    anchors, first, last = (
        (column - offsets[doc_indices]).astype(np.int32)
        for column in (anchors, first, last)
    )
    anchors = pa.array(anchors, mask=is_periodic)
    return doc_indices, {
        "seed": seeds,
        "lane": salts,
        "anchor": anchors,
        "first": first,
        "last": last,
    }


def _seed_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the `length` bytes at each position by repeatedly doubling the hashed width."""
    width = min(length, 8)
    hashes = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=(1,)).astype(
        np.uint64
    )
    while True:
        hashes *= ODD_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
        if width == length:
            return hashes
        hashes = hashes[:-width] * ODD_MULTIPLIER + hashes[width:]
        width *= 2


def _sliding_argmin(hashes: np.ndarray, count: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of `count` hashes."""
    minima = hashes >> POSITION_BITS << POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    width = 1
    while width < count:
        step = min(width, count - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width += step
    return minima & (np.uint64(1) << POSITION_BITS) - np.uint64(1)


def _repeats_previous(
    data: np.ndarray,
    seeds: np.ndarray,
    anchors: np.ndarray,
    first: np.ndarray,
    text_starts: np.ndarray,
    window_size: int,
) -> np.ndarray:
    """Flag runs whose bytes also occur one period (the distance to the previous anchor) earlier in the same text."""
    runs = np.flatnonzero(~is_run_start(seeds))
    prev_starts = first[runs] - (anchors[runs] - anchors[runs - 1])
    runs, prev_starts = (
        runs[prev_starts >= text_starts[runs]],
        prev_starts[prev_starts >= text_starts[runs]],
    )
    spans = sliding_window_view(
        np.append(data, np.zeros(window_size, np.uint8)),
        2 * window_size - seed_bytes(window_size),
    )
    is_repeat = np.zeros(len(seeds), bool)
    is_repeat[runs] = (spans[first[runs]] == spans[prev_starts]).all(axis=1)
    return is_repeat
