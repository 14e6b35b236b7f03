"""An FM-index (Ferragina and Manzini, 2000) over one shard of integer symbols, with vectorized batch queries."""

import numpy as np

from pithead.llm.arrays import lengths_to_offsets, build_suffix_array

SAMPLE_EVERY = 16


class RankedBits:
    """A packed bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
            & np.uint64(1)
            == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )


class WaveletTree:
    """A sequence stored as one bit vector per level, with all left children first (wavelet matrix layout)."""

    def __init__(self, symbols: np.ndarray):
        alphabet = np.arange(symbols.max() + 1)
        self._levels: list[tuple[int, RankedBits]] = []
        for bit_mask in (
            1 << bit for bit in reversed(range(int(alphabet[-1]).bit_length()))
        ):
            is_right = symbols & bit_mask != 0
            self._levels.append((bit_mask, RankedBits(is_right)))
            symbols = np.concatenate(
                [symbols.compress(~is_right), symbols.compress(is_right)]
            )
        self._leaf_starts = self._in_leaves(alphabet, np.zeros_like(alphabet))

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        return self._in_leaves(symbols, positions) - self._leaf_starts[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of occurrences before that position."""
        symbols = np.zeros_like(positions)
        for bit_mask, bits in self._levels:
            is_right = bits[positions]
            symbols += bit_mask * is_right
            positions = self._in_child(bits, is_right, positions)
        return symbols, positions - self._leaf_starts[symbols]

    def _in_leaves(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for bit_mask, bits in self._levels:
            positions = self._in_child(bits, symbols & bit_mask != 0, positions)
        return positions

    @staticmethod
    def _in_child(
        bits: RankedBits, is_right: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        ones = bits.rank(positions)
        return np.where(is_right, bits.zeros + ones, positions - ones)


class FMIndex:
    """A substring index over a text of positive symbols. It stores neither the text nor its full suffix array."""

    def __init__(self, text: np.ndarray):
        suffix_array = np.append(len(text), build_suffix_array(text))
        bwt = np.append(text, 0).astype(np.int32)[suffix_array - 1]
        self._preceding = WaveletTree(bwt)
        self._rows_below = lengths_to_offsets(np.bincount(bwt))
        is_sampled = suffix_array % SAMPLE_EVERY == 0
        self._is_sampled = RankedBits(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for each pattern `symbols[end - length:end]`. Negative symbols never match.

        Returns each pattern's first row in the suffix array and its number of occurrences.
        """
        rows = np.zeros((2, len(ends)), np.int64)
        rows[1] = self._rows_below[-1]
        match_length = 0
        while len(
            active := np.flatnonzero((rows[0] < rows[1]) & (lengths > match_length))
        ):
            match_length += 1
            query_symbols = symbols[ends[active] - match_length]
            rows[:, active[query_symbols < 0]] = 0
            active = active[query_symbols >= 0]
            query_symbols = query_symbols[query_symbols >= 0]
            rows[:, active] = self._rows_below[query_symbols] + self._preceding.rank(
                query_symbols, rows[:, active]
            )
        return rows[0], rows[1] - rows[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row's suffix by following the LF mapping to a sampled position."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_EVERY):
            is_sampled = self._is_sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._preceding.symbol_and_rank(rows[~is_sampled])
            rows = self._rows_below[symbols] + ranks
            pending = pending[~is_sampled]
        return positions
