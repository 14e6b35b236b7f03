"""SentencePiece encoding and decoding of a corpus, without a shuffle."""

from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, size

from pithead.llm.arrays import (
    to_binary_array,
    iter_bounded_slices,
    to_byte_buffer,
    lengths_to_offsets,
    iter_text_slices,
)
from pithead.llm.piece_lattice import PieceLattice
from pithead.llm.piece_model import SPACE_MARK, PieceModel
from pithead.llm.scratch import set_default_arrow_batch_size
from pithead.llm.words import WordCache

BATCH_BYTES = 2 << 20
BATCH_TOKENS = 1 << 20


class SentencePieces:
    """Tokenizes DataFrames with a unigram or BPE model. The model is broadcast, so only the driver needs the file.

    Each task concatenates the distinct words of a batch and builds their suffix array. Two binary searches find all
    occurrences of a piece, which form the lattice edges. The edges are sorted by position and relaxed in one pass.
    """

    def __init__(self, spark: SparkSession, model_path: str | Path):
        set_default_arrow_batch_size(spark)
        self._codec = spark.sparkContext.broadcast(
            PieceCodec(PieceModel.load(model_path))
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add or replace the `token_ids` and `n_tokens` columns. A null or empty `text` has no tokens."""
        codec = self._codec

        @arrow_udf("array<int>")
        def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield from (
                    codec.value.encode(texts[row_slice])
                    for row_slice in iter_text_slices(texts, BATCH_BYTES)
                )

        return docs.withColumn("token_ids", encode_batches("text")).withColumn(
            "n_tokens", size("token_ids").cast("long")
        )

    def decode(self, encoded_docs: DataFrame) -> DataFrame:
        """Add or replace the `decoded_text` column by decoding `token_ids`.

        Null `token_ids` decode to an empty string, control pieces are skipped, and out-of-vocabulary ids are treated
        as unknown. A round trip returns the text as normalized by the model; U+2581 becomes a space.
        """
        codec = self._codec

        @arrow_udf("string")
        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in batches:
                sizes = pc.list_value_length(ids).fill_null(0).to_numpy()
                yield from (
                    codec.value.decode(ids[row_slice])
                    for row_slice in iter_bounded_slices(sizes, BATCH_TOKENS)
                )

        return encoded_docs.withColumn("decoded_text", decode_batches("token_ids"))

    def encode_and_verify(self, docs: DataFrame) -> DataFrame:
        """Like `encode`, but also add `round_trip`, which is true if the ids decode to the original text.

        Encoding and decoding run in the same worker.
        """
        codec = self._codec

        def run_round_trip(texts: pa.Array) -> pa.Array:
            ids = codec.value.encode(texts)
            matches_original = pc.equal(codec.value.decode(ids), texts.fill_null(""))
            return pa.StructArray.from_arrays(
                [ids, matches_original], ["ids", "round_trip"]
            )

        @arrow_udf("struct<ids: array<int>, round_trip: boolean>")
        def encode_and_verify_batches(
            batches: Iterator[pa.Array],
        ) -> Iterator[pa.Array]:
            for texts in batches:
                yield from (
                    run_round_trip(texts[row_slice])
                    for row_slice in iter_text_slices(texts, BATCH_BYTES)
                )

        ids = col("token_ids.ids")
        columns = {
            "token_ids": ids,
            "n_tokens": size(ids).cast("long"),
            "round_trip": col("token_ids.round_trip"),
        }
        return docs.withColumn(
            "token_ids", encode_and_verify_batches("text")
        ).withColumns(columns)


class PieceCodec:
    """Encodes and decodes Arrow batches. Lookup tables and caches are built lazily, once per worker."""

    def __init__(self, model: PieceModel):
        self._model = model

    def encode(self, texts: pa.Array) -> pa.Array:
        ids, offsets = self._words.encode(
            self._normalized(texts.cast(pa.string()).fill_null(""))
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def decode(self, token_ids: pa.Array) -> pa.Array:
        vocab_size = len(self._model.scores)
        offsets = lengths_to_offsets(
            pc.list_value_length(token_ids).fill_null(0).to_numpy()
        )
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < vocab_size), ids, self._model.processor.unk_id()
        )
        nonempty_indices = np.append(
            np.flatnonzero((pc.binary_length(self._surfaces).to_numpy() > 0)[ids]),
            len(ids),
        )
        first_token_indices = nonempty_indices[
            np.searchsorted(nonempty_indices, offsets[:-1])
        ]
        ids[first_token_indices[first_token_indices < offsets[1:]]] += vocab_size
        data, byte_offsets = to_byte_buffer(self._surfaces.take(ids))
        texts = to_binary_array(data, byte_offsets[offsets])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()],
                pa.string(),
            )

    def _normalized(self, texts: pa.Array) -> pa.Array:
        if self._model.rewrites_text:
            texts = pa.array(
                map(self._model.processor.normalize, texts.to_pylist()), pa.string()
            )
        elif self._model.adds_space:
            texts = pc.binary_join_element_wise(
                pc.if_else(pc.equal(texts, ""), "", " "), texts, ""
            )
        return pc.replace_substring(texts, SPACE_MARK, " ")

    @cached_property
    def _words(self) -> WordCache:
        return WordCache(PieceLattice(self._model).encode_words)

    @cached_property
    def _surfaces(self) -> pa.Array:
        """Lookup table from piece id to decoded bytes.

        The first half holds each piece's mid-text form. The second half holds its start-of-text form, without the
        dummy prefix space.
        """
        model = self._model
        default_forms = {
            piece_id: piece.encode() for piece_id, piece in model.pieces.items()
        }
        initial_forms = (
            {
                piece_id: surface.removeprefix(b" ")
                for piece_id, surface in default_forms.items()
            }
            if model.adds_space
            else {}
        )
        default_forms |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(model.byte_ids)
        }
        default_forms[model.processor.unk_id()] = model.processor.decode(
            [model.processor.unk_id()]
        ).encode()
        surfaces = [
            table.get(piece_id, b"")
            for table in (default_forms, default_forms | initial_forms)
            for piece_id in range(len(model.scores))
        ]
        return pa.array(surfaces, pa.large_binary())
