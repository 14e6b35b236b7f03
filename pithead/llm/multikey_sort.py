"""Multikey quicksort (Bentley and Sedgewick, 1997) of byte strings, vectorized across all unsorted partitions."""

import numpy as np
import pyarrow as pa

from pithead.llm.arrays import to_byte_buffer, lengths_to_offsets, concat_ranges


def to_padded_matrix(strings: pa.Array) -> np.ndarray:
    """Convert strings to rows of a byte matrix, zero-padded to a multiple of eight bytes."""
    data, offsets = to_byte_buffer(strings)
    lengths = np.diff(offsets)
    rows = np.zeros((len(strings), lengths.max(initial=0) // 8 * 8 + 8), np.uint8)
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = data
    return rows


def multikey_quicksort(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and longest common prefix (LCP) array for `rows` from `to_padded_matrix`.

    The LCP array holds the number of leading bytes each sorted row shares with the previous one (0 for the first).
    Each partition is split three ways on an eight-byte key; only rows equal to the pivot advance to the next key.
    """
    keys = rows.view(">u8").astype(np.uint64)
    n_rows, n_keys = keys.shape
    order = np.arange(n_rows)
    rng = np.random.default_rng(0)
    starts = np.array([0])
    lengths = np.array([n_rows])
    depths = np.array([0])
    while (unsorted := (lengths > 1) & (depths < n_keys)).any():
        starts = starts[unsorted]
        lengths = lengths[unsorted]
        depths = depths[unsorted]
        row_indices = order[concat_ranges(starts, lengths)]
        values = keys.ravel()[row_indices * n_keys + np.repeat(depths, lengths)]
        pivots = np.repeat(keys[order[starts + rng.integers(lengths)], depths], lengths)
        offsets = lengths_to_offsets(lengths)
        partitions = []
        for mask, depth_increment in (
            (values < pivots, 0),
            (values == pivots, 1),
            (values > pivots, 0),
        ):
            selected = np.flatnonzero(mask)
            counts = np.diff(np.searchsorted(selected, offsets))
            order[concat_ranges(starts, counts)] = row_indices[selected]
            partitions.append((starts, counts, depths + depth_increment))
            starts = starts + counts
        starts, lengths, depths = np.hstack(partitions)

    sorted_rows = rows[order]
    mismatches = sorted_rows[1:] != sorted_rows[:-1]
    mismatches[:, -1] = True
    return order, np.append(0, mismatches.argmax(axis=1))[:n_rows]
