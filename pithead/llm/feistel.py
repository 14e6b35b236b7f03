"""A keyed permutation of an integer range. It needs no lookup table, so any task can evaluate it independently."""

import hashlib

import numpy as np

ROUNDS = 6

# The multipliers of the SplitMix64 finalizer, which is used as the round function.
MIXERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def permute(values: np.ndarray, size: int, key: str) -> np.ndarray:
    """Map `values` through the permutation of [0, `size`) determined by `key`.

    The Feistel network's domain is `size` rounded up to an even power of two. Out-of-range outputs are permuted again
    until they are in range (cycle-walking; Black and Rogaway, 2002), which takes fewer than four passes on average.
    """
    if len(values) and not 0 <= values.min() <= values.max() < size:
        raise ValueError(f"Only the numbers below {size} are permuted")
    half_bits = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    round_keys = np.frombuffer(
        hashlib.shake_128(key.encode()).digest(8 * ROUNDS), "<u8"
    )
    permuted = values.astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        left, right = np.divmod(permuted[pending], np.uint64(1) << half_bits)
        for round_key in round_keys:
            mixed = (right ^ round_key) * MIXERS[0]
            mixed = (mixed ^ mixed >> np.uint64(27)) * MIXERS[1]
            left, right = right, left ^ mixed >> np.uint64(64) - half_bits
        permuted[pending] = left << half_bits | right
        pending = pending[permuted[pending] >= size]
    return permuted.astype(np.int64)
