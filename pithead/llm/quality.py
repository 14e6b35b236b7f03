"""Quality filtering: reject documents with high perplexity under a language model trained on trusted text."""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    exp,
    get,
    greatest,
    length,
    lit,
    log,
    octet_length,
    percentile,
    pmod,
    sort_array,
    struct,
    substr,
    xxhash64,
)

from pithead.llm.arrays import (
    to_binary_array,
    iter_bounded_slices,
    to_byte_buffer,
    lengths_to_offsets,
    iter_text_slices,
)
from pithead.llm.documents import document_key, text_or_empty, exclude_documents
from pithead.llm.kneser_ney import MAX_ORDER, SYMBOLS, KneserNeyModel
from pithead.llm.scratch import materialize_to_scratch, working_tables
from pithead.llm.words import split_words
from pithead.operators.joins import broadcast_if_small

BLOCK_BYTES = 32 << 20
BATCH_BYTES = 2 << 20
STEPS_PER_NAT = 1000

# Bytes that never occur in UTF-8 serve as start/end markers and as counters for consecutive repeats of a word.
START = b"\xff"
END = b"\xfe"
REPEATS = bytes(range(0xF5, 0xFE))
DIGIT_NORMALIZATION_TABLE = bytes.maketrans(b"123456789", b"000000000")

# Perplexity varies more for short clean texts, so limits are set per length band. Bands grow by this factor.
BAND_RATIO = 4


def classify_quality(
    docs: DataFrame, trusted_ids: DataFrame, order: int = 5
) -> DataFrame:
    """Train on the distinct texts whose `doc_id` is in `trusted_ids`, then score and classify every document.

    See `apply_perplexity_limits` for how the thresholds are set.
    """
    distinct_ids = broadcast_if_small(
        materialize_to_scratch(trusted_ids.select("doc_id").distinct(), "trusted-ids")
    )
    trusted_docs = docs.select("doc_id", "lang", "text").join(
        distinct_ids, "doc_id", "left_semi"
    )
    with working_tables(docs.sparkSession) as stage:
        trusted_texts = stage(
            trusted_docs.select(_language(), text_or_empty().alias("text")).distinct()
        )
        held_out_scores = _score_held_out(trusted_texts, order)
        model = train_language_model(trusted_texts, order)
    scores = score_documents(docs, model).join(
        distinct_ids.withColumn("trusted", lit(True)), "doc_id", "left"
    )
    return apply_perplexity_limits(scores.fillna(False, ["trusted"]), held_out_scores)


def drop_low_quality(
    docs: DataFrame, trusted_ids: DataFrame, order: int = 5
) -> DataFrame:
    """Return the rows of `docs` that pass `classify_quality`, unchanged."""
    return exclude_documents(
        docs,
        classify_quality(docs, trusted_ids, order).filter(~col("keep")),
        _document_language_key(),
    )


def train_language_model(trusted_docs: DataFrame, order: int = 5) -> KneserNeyModel:
    """Train a Kneser-Ney model per `lang` on the byte n-grams of each full `text`. A null `lang` is treated as ''."""
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be between 1 and {MAX_ORDER}")

    def count_ngrams_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                counts = _count_ngrams(
                    batch["text"].filter(pc.equal(batch["lang"], language)), order
                )
                yield from counts.append_column(
                    "lang", pa.repeat(language, len(counts))
                ).to_batches()

    counts = trusted_docs.select(_language(), "text").mapInArrow(
        count_ngrams_by_language, "gram long, count long, lang string"
    )
    return KneserNeyModel.from_counts(counts, order)


def score_documents(
    docs: DataFrame, model: KneserNeyModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Compute per-symbol perplexity, returning one row per document and language.

    The output columns are `document`, `doc_id`, `lang`, `n_symbols` and `perplexity`. A null or empty text has one
    symbol, the end marker.

    The model is never broadcast. Documents are hash-partitioned into blocks of about `block_bytes`. Each block's
    distinct n-grams are joined with the sharded model, and the results are cogrouped with the block's texts.
    """
    order = model.order
    num_blocks = math.ceil(
        (docs.select(F.sum(octet_length("text"))).first()[0] or 1) / block_bytes
    )
    compressed_docs = docs.select(
        pmod(xxhash64(_document_language_key()), lit(num_blocks)).alias("block"),
        _language(),
        _document_language_key().alias("document"),
        coalesce(octet_length("text"), lit(0)).alias("size"),
        arrow_udf(_compress, "binary")("text").alias("content"),
    )

    def extract_distinct_ngrams(block: pa.Table) -> pa.Table:
        ngrams = (
            pa.chunked_array(
                [
                    _extract_ngrams(texts, order)[0].unique()
                    for texts in _decompress(block)
                ]
            )
            .unique()
            .sort()
        )
        return pa.table(
            {name: pa.repeat(block[name][0], len(ngrams)) for name in ("block", "lang")}
            | {"gram": ngrams}
        )

    def score_block(block: pa.Table, lookup: pa.Table) -> pa.Table:
        lookup_ngrams = lookup["gram"].combine_chunks()
        surprisals = lookup["surprise"].to_numpy().astype(np.float64)
        lengths, surprisal_sums = [], []
        for texts in _decompress(block):
            ngrams, offsets = _extract_ngrams(texts, order)
            lengths.append(np.diff(offsets))
            surprisal_sums.append(
                np.add.reduceat(
                    surprisals[pc.index_in(ngrams, lookup_ngrams).to_numpy()],
                    offsets[:-1],
                )
            )
        n_symbols = np.concatenate(lengths)
        metrics = {
            "n_symbols": n_symbols,
            "perplexity": np.exp(np.concatenate(surprisal_sums) / n_symbols),
        }
        return pa.table({"document": block["document"], **metrics})

    docs_by_block = compressed_docs.groupBy("block", "lang")
    score_schema = (
        compressed_docs.select("document")
        .schema.add("n_symbols", "long")
        .add("perplexity", "double")
    )
    with working_tables(docs.sparkSession) as stage:
        block_ngrams = stage(
            docs_by_block.applyInArrow(
                extract_distinct_ngrams, "block long, lang string, gram long"
            )
        )
        surprisals = model.probabilities(block_ngrams).withColumn(
            "surprise", -log("probability").cast("float")
        )
        block_surprisals = stage(
            block_ngrams.join(surprisals.drop("probability"), ["lang", "gram"])
        )
        scores = docs_by_block.cogroup(
            block_surprisals.groupBy("block", "lang")
        ).applyInArrow(score_block, score_schema)
        perplexities = scores.distinct().select(
            "document", "document.doc_id", "document.lang", "n_symbols", "perplexity"
        )
        return materialize_to_scratch(perplexities, "perplexities")


def apply_perplexity_limits(
    scores: DataFrame,
    held_out_scores: DataFrame,
    trusted_quantile: float = 0.9,
    margin: float = 1.5,
) -> DataFrame:
    """Add `perplexity_limit` and `keep` to `scores`. `keep` is true if the text is within its limit or empty.

    `held_out_scores` holds the score of each distinct trusted text under a model that was not trained on it. The
    limit is `margin` times the `trusted_quantile` of those scores, computed per language or per language and length
    band, whichever is higher. Low-quality documents outside the trusted set therefore cannot affect it.

    A band with no trusted text falls back to the next longer band. In a language with no trusted text, every text
    has the perplexity of the uniform model, which is used in place of the quantile. Log perplexities are rounded up
    to a thousandth of a nat so that exact quantiles need only a small histogram.
    """
    quantized_log_perplexity = ceil(log("perplexity") * STEPS_PER_NAT)
    quantile = exp(
        percentile(quantized_log_perplexity, trusted_quantile) / STEPS_PER_NAT
    ).alias("quantile")
    language = _language().alias("language")
    band = length(conv("n_symbols", 10, BAND_RATIO))
    band_quantiles = held_out_scores.groupBy(language, band.alias("band")).agg(quantile)
    bands = band_quantiles.groupBy("language").agg(
        sort_array(collect_list(struct("band", "quantile"))).alias("bands")
    )
    quantiles = materialize_to_scratch(
        held_out_scores.groupBy(language).agg(quantile).join(bands, "language"),
        "quantiles",
    )

    matched_band = get(
        F.filter("bands", lambda candidate: candidate["band"] >= band), 0
    )
    limit = margin * coalesce(
        greatest("quantile", matched_band["quantile"]), lit(SYMBOLS)
    )
    should_keep = (col("perplexity") <= limit) | (col("n_symbols") == 1)
    scores_with_quantiles = scores.join(
        broadcast_if_small(quantiles), _language() == col("language"), "left"
    )
    return scores_with_quantiles.withColumns(
        {"perplexity_limit": limit, "keep": should_keep}
    ).drop(*quantiles.columns)


def _score_held_out(texts: DataFrame, order: int) -> DataFrame:
    """Score the texts with two-fold cross-validation, assigning folds by text hash.

    A model has lower perplexity on its training texts than on unseen clean texts, so in-sample scores would set the
    limit too low. Each fold of a language is modelled as a separate language so that one pass handles both.
    """
    fold = pmod(xxhash64("text"), lit(2))

    def assign_fold(fold_id: Column) -> DataFrame:
        return texts.withColumns(
            {
                "doc_id": lit(0).cast("long"),
                "lang": concat(fold_id.cast("string"), "lang"),
            }
        )

    scores = score_documents(
        assign_fold(1 - fold), train_language_model(assign_fold(fold), order)
    )
    return scores.select(
        substr("lang", lit(2)).alias("lang"), "n_symbols", "perplexity"
    )


def _language() -> Column:
    return coalesce("lang", lit("")).alias("lang")


def _document_language_key() -> Column:
    return document_key().withField("lang", col("lang"))


def _compress(texts: pa.Array) -> pa.Array:
    """Compress each text with zstd, whose entropy coding nearly halves shuffle size compared with Spark's codec."""
    data, offsets = to_byte_buffer(texts)
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.array(
        [compress(data[start:end]) for start, end in pairwise(offsets.tolist())],
        pa.binary(),
    )


def _decompress(block: pa.Table) -> Iterator[pa.Array]:
    decompress = zstandard.ZstdDecompressor().decompress
    for row_slice in iter_bounded_slices(block["size"].to_numpy(), BATCH_BYTES):
        yield pa.array(
            [
                decompress(content)
                for content in block["content"][row_slice].to_pylist()
            ],
            pa.large_binary(),
        )


def _count_ngrams(texts: pa.Array, order: int) -> pa.Table:
    partial_counts = [
        _extract_ngrams(texts[row_slice], order)[0].value_counts()
        for row_slice in iter_text_slices(texts, BATCH_BYTES)
    ]
    grouped_counts = pa.Table.from_struct_array(
        pa.chunked_array(partial_counts)
    ).group_by("values", use_threads=False)
    return grouped_counts.aggregate([("counts", "sum")]).rename_columns(
        ["gram", "count"]
    )


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[pa.Array, np.ndarray]:
    """Return the n-gram ending at each symbol, and the offsets of each text's n-grams.

    An n-gram model cannot detect repeated words, so each consecutive repeat is replaced by a repeat-count symbol.
    """
    words, first_word_indices = split_words(texts)
    is_repeat = np.zeros(len(words) + 1, bool)
    is_repeat[1:-1] = pc.equal(words[1:], words[:-1]).to_numpy(zero_copy_only=False)
    is_repeat[first_word_indices] = False
    indices = np.arange(len(is_repeat))
    repeat_counts = indices - np.maximum.accumulate(np.where(is_repeat, 0, indices))
    repeat_symbols = to_binary_array(
        np.frombuffer(REPEATS, np.uint8)[repeat_counts % len(REPEATS)], indices
    )
    data, word_offsets = to_byte_buffer(
        pc.if_else(is_repeat[:-1], repeat_symbols, words)
    )
    offsets = word_offsets[first_word_indices]

    prefix, suffix, separator = (
        pa.scalar(marker, pa.large_binary()) for marker in (START * 7, END, b"")
    )
    padded, _ = to_byte_buffer(
        pc.binary_join_element_wise(
            prefix, to_binary_array(data, offsets), suffix, separator
        )
    )
    byte_windows = np.ndarray(
        len(padded) - 7,
        ">i8",
        padded.tobytes().translate(DIGIT_NORMALIZATION_TABLE),
        strides=(1,),
    )
    ngrams = byte_windows.astype(np.int64)[padded[7:] != START[0]]
    ngrams &= (1 << 8 * order) - 1
    return pa.array(ngrams), lengths_to_offsets(np.diff(offsets) + 1)
