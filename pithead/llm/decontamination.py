"""Benchmark contamination detection in training text, using one FM-index per shard and no shuffle."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from pithead.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    lengths_to_offsets,
    concat_ranges,
    iter_text_slices,
)
from pithead.llm.documents import unique_column_name
from pithead.llm.expressions import remove_spans
from pithead.llm.fm_index import FMIndex
from pithead.llm.scratch import set_default_arrow_batch_size, materialize_to_scratch
from pithead.operators.frames import with_column_evaluated_once

SHARD_BYTES = 4 << 20
BENCHMARK_BLOCK_BYTES = 8 << 20
MATCH_TYPE = "struct<n_words: long, n_hit: long, spans: array<struct<start: int, end: int>>, item_ids: array<string>>"

# Word characters are ASCII letters, ASCII digits and all non-ASCII characters. Other bytes map to 0.
WORD_BYTES = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0 for byte in range(256)
).lower()
DOCUMENT_END, FIRST_WORD = 1, 2


class TokenizedTexts(NamedTuple):
    """A tokenized batch of texts: word `codes` that index `vocabulary`, and each word's byte range in the batch."""

    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first_words: np.ndarray
    first_bytes: np.ndarray


class BenchmarkNgrams(NamedTuple):
    """A benchmark block's n-grams. N-gram i is `codes[ends[i] - lengths[i]:ends[i]]`, from `item_ids[items[i]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    ends: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: int = 5,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Annotate each row of `docs` with its n-gram overlap with `benchmark`, which has columns `item_id` and `text`.

    An n-gram is `window_words` consecutive words of an item, or the whole item if it is shorter. A-Z are lowercased
    and ASCII punctuation separates words. A word is a hit if it is part of a matching n-gram. Adds or replaces:

    - `n_words`, `n_hit`, and `contaminated`: true if there are hits and they cover at least `min_hit_percent` of words.
    - `item_ids`: the distinct IDs of matched items, sorted as strings. Items with a null ID only contribute hits.
    - `spans`: the UTF-8 byte ranges of the maximal runs of hits, and `clean_text`: the text with them removed.

    A null text has no words and stays null. The benchmark is broadcast in blocks of about `block_bytes`, and the
    corpus is scanned once per block.
    """
    set_default_arrow_batch_size(docs.sparkSession)
    match_col = unique_column_name(docs, "_match")
    annotated = docs
    match_acc = lit(None).cast(MATCH_TYPE)
    for block_index, block in enumerate(_split_benchmark(benchmark, block_bytes)):
        ngrams = docs.sparkSession.sparkContext.broadcast(
            _build_benchmark_ngrams(block.toArrow(), window_words)
        )
        match_expr = _match(ngrams, match_acc)
        annotated = with_column_evaluated_once(
            materialize_to_scratch(annotated, "searched") if block_index else annotated,
            match_col,
            match_expr,
        )
        match_acc = col(match_col)
    n_words = match_acc["n_words"]
    n_hit = match_acc["n_hit"]
    clean_text = when(
        n_hit > 0, remove_spans(col("text"), match_acc["spans"]).cast("string")
    )
    return annotated.withColumns(
        {
            "n_words": n_words,
            "n_hit": n_hit,
            "contaminated": (n_hit > 0) & (100 * n_hit >= min_hit_percent * n_words),
            "item_ids": sort_array(match_acc["item_ids"]),
            "spans": match_acc["spans"],
            "clean_text": clean_text.otherwise(col("text")),
        }
    ).drop(match_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 13
) -> DataFrame:
    """Drop the rows of `docs` that `find_contamination` flags as contaminated, leaving the rest unchanged."""
    annotated = find_contamination(
        docs.select("text", struct("*").alias("row")), benchmark, window_words
    )
    return annotated.filter(~col("contaminated")).select("row.*")


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    items = benchmark.select(col("item_id").cast("string"), "text").distinct()
    n_blocks = math.ceil(
        (items.select(F.sum(octet_length("text"))).first()[0] or 1) / block_bytes
    )
    return [
        items.filter(pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block)
        for block in range(n_blocks)
    ]


def _words(texts: pa.Array) -> TokenizedTexts:
    data, byte_offsets = to_byte_buffer(texts)
    normalized = np.frombuffer(data.tobytes().translate(WORD_BYTES), np.uint8)
    in_word = normalized != 0
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = in_word[1:] & in_word[:-1]
    is_continuation[byte_offsets] = False
    starts = np.flatnonzero(in_word & ~is_continuation[:-1])
    ends = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
    words = to_binary_array(
        normalized.compress(in_word), lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    word_offsets = np.searchsorted(starts, byte_offsets)
    return TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        starts,
        ends,
        word_offsets,
        byte_offsets,
    )


def _build_benchmark_ngrams(block: pa.Table, window_words: int) -> BenchmarkNgrams:
    words = _words(block["text"].combine_chunks())
    word_counts = np.diff(words.first_words)
    lengths = np.minimum(word_counts, window_words)
    ngram_counts = np.where(word_counts > 0, word_counts - lengths + 1, 0)
    items = np.repeat(np.arange(len(word_counts)), ngram_counts)
    ends = concat_ranges(words.first_words[:-1] + lengths, ngram_counts)
    return BenchmarkNgrams(
        words.vocabulary,
        words.codes,
        ends,
        lengths[items],
        items,
        block["item_id"].combine_chunks(),
    )


def _match(ngrams: Broadcast, prev_match: Column) -> Column:
    """Match each text against one benchmark block and merge the result with `prev_match` from earlier blocks."""

    @arrow_udf(MATCH_TYPE)
    def benchmark_match(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, matches in batches:
            for shard in iter_text_slices(texts, SHARD_BYTES):
                yield _match_shard(_words(texts[shard]), ngrams.value, matches[shard])

    return benchmark_match("text", prev_match)


def _match_shard(
    words: TokenizedTexts, ngrams: BenchmarkNgrams, prev_matches: pa.StructArray
) -> pa.StructArray:
    starts, lengths, item_ids = _find_ngram_matches(words, ngrams)
    for ids, prev_ids in zip(
        item_ids, pc.struct_field(prev_matches, "item_ids").to_pylist()
    ):
        ids.update(prev_ids or ())
    prev_starts, prev_ends = _byte_spans_to_word_ranges(
        words, pc.struct_field(prev_matches, "spans")
    )
    start_counts, end_counts = (
        np.bincount(np.concatenate(bounds), minlength=len(words.codes) + 1)
        for bounds in ([starts, prev_starts], [starts + lengths, prev_ends])
    )
    hits = np.flatnonzero(np.cumsum(start_counts - end_counts))
    columns = {
        "n_words": np.diff(words.first_words),
        "n_hit": np.diff(np.searchsorted(hits, words.first_words)),
        "spans": _hits_to_byte_spans(words, hits),
        "item_ids": pa.array(
            [list(ids - {None}) for ids in item_ids], pa.list_(pa.string())
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _find_ngram_matches(
    words: TokenizedTexts, ngrams: BenchmarkNgrams
) -> tuple[np.ndarray, np.ndarray, list[set[str | None]]]:
    """Return the word offset and length of every n-gram match in the shard, and the matched item IDs per text."""
    n_texts = len(words.first_words) - 1
    index = FMIndex(
        np.insert(words.codes + FIRST_WORD, words.first_words[1:], DOCUMENT_END)
    )
    symbols = (
        pc.add(pc.index_in(ngrams.vocabulary, words.vocabulary), FIRST_WORD)
        .fill_null(-1)
        .to_numpy()
    )
    first_rows, counts = index.search(
        symbols[ngrams.codes], ngrams.ends, ngrams.lengths
    )

    # Items can share an n-gram, so deduplicate to locate each one only once.
    matched = np.flatnonzero(counts)
    _, unique_indices, inverse = np.unique(
        np.stack([first_rows[matched], ngrams.lengths[matched]]),
        axis=1,
        return_index=True,
        return_inverse=True,
    )
    unique_ngrams = matched[unique_indices]
    positions = index.locate(
        concat_ranges(first_rows[unique_ngrams], counts[unique_ngrams])
    )
    text_indices = (
        np.searchsorted(
            words.first_words + np.arange(n_texts + 1), positions, side="right"
        )
        - 1
    )
    ngram_indices = np.repeat(np.arange(len(unique_ngrams)), counts[unique_ngrams])

    items_by_ngram = [set() for _ in unique_ngrams]
    item_ids = [set() for _ in range(n_texts)]
    for ngram_index, item_id in zip(
        inverse.tolist(), ngrams.item_ids.take(ngrams.items[matched]).to_pylist()
    ):
        items_by_ngram[ngram_index].add(item_id)
    for text_index, ngram_index in set(
        zip(text_indices.tolist(), ngram_indices.tolist())
    ):
        item_ids[text_index] |= items_by_ngram[ngram_index]
    return (
        positions - text_indices,
        ngrams.lengths[unique_ngrams][ngram_indices],
        item_ids,
    )


def _hits_to_byte_spans(words: TokenizedTexts, hits: np.ndarray) -> pa.Array:
    """Merge consecutive word indices in `hits` into byte spans per text, relative to the start of that text."""
    text_indices = np.searchsorted(words.first_words, hits, side="right") - 1
    is_span_start = np.diff(hits + text_indices, prepend=-2) > 1
    text_indices = text_indices[is_span_start]
    bounds = (
        words.starts[hits[is_span_start]],
        words.ends[hits[np.roll(is_span_start, -1)]],
    )
    spans = [
        (bound - words.first_bytes[text_indices]).astype(np.int32) for bound in bounds
    ]
    offsets = np.searchsorted(text_indices, np.arange(len(words.first_words))).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(spans, ["start", "end"])
    )


def _byte_spans_to_word_ranges(
    words: TokenizedTexts, spans: pa.Array
) -> list[np.ndarray]:
    """Return each span's start and exclusive end word index. This is the inverse of `_hits_to_byte_spans`."""
    text_offsets = np.repeat(
        words.first_bytes[:-1], pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    return [
        np.searchsorted(words.starts, bound.to_numpy() + text_offsets)
        for bound in spans.flatten().flatten()
    ]
