"""Batch subword tokenization: match vocabulary pieces with a suffix array, then search the resulting lattice."""

import math
from array import array
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np

from pithead.llm.arrays import (
    iter_bounded_slices,
    lengths_to_offsets,
    concat_ranges,
    build_suffix_array,
)
from pithead.llm.piece_model import PieceModel

INDEXED_CHARACTERS = 1 << 17
CACHED_PAIRS = 1 << 19

# Reserved symbol ids for word separators and out-of-vocabulary characters.
# Both sort below the vocabulary's characters and never occur in a piece.
SEPARATOR, FOREIGN = 1, 2

Edge = tuple[int, int, int]
Merges = list[tuple[float, str, str]]


class PieceLattice:
    """Tokenizes words in batches, producing the same pieces as the SentencePiece library."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._unknown = model.processor.unk_id()
        self._score_of = {
            piece: model.scores[piece_id] for piece_id, piece in model.pieces.items()
        }
        self._lengths = [
            len(model.pieces.get(piece_id, "?"))
            for piece_id in range(len(model.scores))
        ]
        self._depth = max(self._lengths)
        alphabet = sorted(map(ord, set("".join(model.pieces.values()))))
        self._symbol_of = np.full(0x110000, FOREIGN, np.int32)
        self._symbol_of[alphabet] = FOREIGN + 1 + np.arange(len(alphabet))
        self._pieces = np.array(sorted(model.pieces, key=model.pieces.get))
        keys = [
            self._symbols(model.pieces[piece_id]).astype(">u4").tobytes()
            for piece_id in self._pieces
        ]
        self._lowest = np.array(keys, f"S{4 * self._depth}")
        self._highest = np.array([key.ljust(4 * self._depth, b"\xff") for key in keys])
        self._known_merges: dict[int, Merges | None] = {}
        self._may_follow: list[dict[int, bool]] = [{} for _ in model.scores]

    def encode_words(self, words: list[str]) -> Iterator[bytes]:
        """Yield each word's piece ids as packed 32-bit integers."""
        sizes = np.array([len(word) + 1 for word in words], np.int64)
        relax_edges = (
            self._relax_by_merges if self._model.is_bpe else self._relax_by_score
        )
        for batch_slice in iter_bounded_slices(sizes, INDEXED_CHARACTERS):
            text = "\n".join(words[batch_slice]) + "\n"
            word_starts = lengths_to_offsets(sizes[batch_slice])
            symbols = self._symbols(text)
            symbols[word_starts[1:] - 1] = SEPARATOR
            backpointers = relax_edges(self._edges(symbols), word_starts.tolist())
            for start, next_start in pairwise(word_starts.tolist()):
                yield self._trace_back(text, backpointers, start, next_start - 1)

    def _symbols(self, text: str) -> np.ndarray:
        return self._symbol_of[np.frombuffer(text.encode("utf-32-le"), "<u4")]

    def _edges(self, symbols: np.ndarray) -> Iterable[Edge]:
        """Return a (start, end, piece_id) edge for every piece occurrence, sorted by end and then start."""
        suffix_array = build_suffix_array(symbols, self._depth)
        padded = np.concatenate([symbols, np.zeros(self._depth, np.int32)]).astype(
            ">u4"
        )
        suffixes = np.ndarray(len(symbols), self._lowest.dtype, padded, strides=(4,))
        first_match = np.searchsorted(
            suffixes, self._lowest, "left", sorter=suffix_array
        )
        counts = (
            np.searchsorted(suffixes, self._highest, "right", sorter=suffix_array)
            - first_match
        )
        starts, piece_ids = suffix_array[concat_ranges(first_match, counts)], np.repeat(
            self._pieces, counts
        )

        lengths = np.array(self._lengths)
        is_unmatched = symbols != SEPARATOR
        is_unmatched[starts[lengths[piece_ids] == 1]] = False
        starts = np.concatenate([starts, np.flatnonzero(is_unmatched)])
        piece_ids = np.concatenate(
            [piece_ids, np.full(is_unmatched.sum(), self._unknown)]
        )
        ends = starts + lengths[piece_ids]
        sort_order = np.argsort(ends * len(symbols) + starts)
        return zip(
            *(memoryview(column[sort_order]) for column in (starts, ends, piece_ids))
        )

    def _relax_by_score(
        self, edges: Iterable[Edge], word_starts: list[int]
    ) -> list[int | None]:
        """Run the unigram Viterbi forward pass and return the last piece on the best path to each position."""
        scores = list(self._model.scores)
        scores[self._unknown] = min(self._score_of.values()) - 10
        best_scores = [-math.inf] * (word_starts[-1] + 1)
        backpointers = [None] * (word_starts[-1] + 1)
        for start in word_starts:
            best_scores[start] = 0.0
        for start, end, piece_id in edges:
            if (score := best_scores[start] + scores[piece_id]) > best_scores[end]:
                best_scores[end], backpointers[end] = score, piece_id
        return backpointers

    def _relax_by_merges(
        self, edges: Iterable[Edge], word_starts: list[int]
    ) -> list[int | None]:
        """Return the last piece of each prefix's BPE encoding.

        A sequence of pieces is a valid BPE encoding if and only if each adjacent pair is the encoding of its own
        text. Only one edge into a position can therefore follow the piece that ends at that edge's start.
        """
        if sum(map(len, self._may_follow)) > CACHED_PAIRS:
            self._may_follow = [{} for _ in self._may_follow]
        backpointers = [None] * (word_starts[-1] + 1)
        pair_cache = self._may_follow
        for start in word_starts:
            backpointers[start] = self._unknown
        for start, end, piece_id in edges:
            if backpointers[end] is None:
                prev_id = backpointers[start]
                if (is_valid_pair := pair_cache[piece_id].get(prev_id)) is None:
                    is_valid_pair = pair_cache[piece_id][prev_id] = self._stay_apart(
                        prev_id, piece_id
                    )
                if is_valid_pair:
                    backpointers[end] = piece_id
        return backpointers

    def _stay_apart(self, left_id: int, right_id: int) -> bool:
        """Return whether BPE builds both pieces without merging across their boundary. Ties merge leftmost first."""
        if right_id == self._unknown:
            return True
        if (right_merges := self._merges(right_id)) is None:
            return False
        if left_id == self._unknown:
            return True
        left_merges = self._merges(left_id)
        left_step = 0
        right_step = 0
        while True:
            (left_score, _, tail), (right_score, head, _) = (
                left_merges[left_step],
                right_merges[right_step],
            )
            boundary_score = self._score_of.get(tail + head, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                left_step += 1
            else:
                right_step += 1

    def _merges(self, piece_id: int) -> Merges | None:
        if piece_id not in self._known_merges:
            self._known_merges[piece_id] = self._build(piece_id)
        return self._known_merges[piece_id]

    def _build(self, piece_id: int) -> Merges | None:
        """Return the BPE merge steps that build a piece, or None if the piece is unreachable.

        Each step holds the merge score and the first and last parts before that merge.
        """
        parts = list(self._model.pieces[piece_id])
        steps = []
        while len(parts) > 1:
            scores = [
                self._score_of.get(left + right, -math.inf)
                for left, right in pairwise(parts)
            ]
            if (best_score := max(scores)) == -math.inf:
                return None
            steps.append((best_score, parts[0], parts[-1]))
            merge_index = scores.index(best_score)
            parts[merge_index : merge_index + 2] = [
                parts[merge_index] + parts[merge_index + 1]
            ]
        return [*steps, (-math.inf, parts[0], parts[0])]

    def _trace_back(
        self, text: str, backpointers: list[int | None], start: int, end: int
    ) -> bytes:
        """Backtrack from `end` to `start` and return the packed piece ids.

        Unknown characters use byte fallback if the model supports it; otherwise each run becomes one unknown id.
        """
        ids, byte_ids = array("i"), self._model.byte_ids
        while end > start:
            piece_id = backpointers[end]
            end -= self._lengths[piece_id]
            if piece_id != self._unknown:
                ids.append(piece_id)
            elif byte_ids:
                ids.extend(byte_ids[byte] for byte in reversed(text[end].encode()))
            elif piece_id not in ids[-1:]:
                ids.append(piece_id)
        ids.reverse()
        return ids.tobytes()
