"""Helpers for working on a whole batch of texts at once inside a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all `texts` end to end, and where each starts, followed by the total. Null is empty."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = texts.cast(pa.large_binary())
    values = values.fill_null(b"") if values.null_count else values
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of `byte_buffer`: `data` cut at the byte `offsets`, without copying it."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several things starts when they are laid end to end, followed by the total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of each range, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    opens = np.ones(len(values), bool)
    opens[1:] = values[1:] != values[:-1]
    return opens


def iter_bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose `sizes` add up to at most `limit`. A larger element gets a slice of its own.

    Arrow's allocator would otherwise hoard what the work on a slice has freed, so that is handed back after each.
    """
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1,
        )
        yield slice(start, end)
        pa.default_memory_pool().release_unused()
        start = end


def iter_text_slices(texts: pa.Array, limit: int) -> Iterator[slice]:
    """Consecutive slices of whole `texts` with at most `limit` bytes, which bound the memory of a task."""
    return iter_bounded_slices(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def build_suffix_array(symbols: np.ndarray, depth: int | None = None) -> np.ndarray:
    """The start of every suffix of the positive `symbols`, in sorted order, by prefix doubling.

    With a `depth`, suffixes that agree in that many symbols may come in any order.
    """
    size = len(symbols)
    bits = int(symbols.max(initial=1)).bit_length()
    compared = 63 // bits
    keys = np.zeros(size, np.int64)
    for ahead in range(compared):
        keys <<= bits
        keys[: max(size - ahead, 0)] |= symbols[ahead:]
    order = np.arange(size)
    tied = np.arange(size)
    ranks = np.zeros(size + 1, np.int64)
    while True:
        by_key = np.argsort(keys)
        order[tied] = suffixes = order[tied][by_key]
        opens = is_run_start(keys[by_key])
        ranks[suffixes] = np.maximum.accumulate(np.where(opens, tied, 0)) + 1
        tied = tied[~(opens & np.roll(opens, -1))]
        if not len(tied) or compared >= (depth or size):
            return order
        keys = (
            ranks[order[tied]] * (size + 1)
            + ranks[np.minimum(order[tied] + compared, size)]
        )
        compared *= 2
