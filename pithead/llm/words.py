"""Pre-tokenise texts at boundaries that no subword token crosses, so each distinct word is tokenised once."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from pithead.llm.arrays import to_binary_array, to_byte_buffer

CACHED_WORDS = 400_000


def _build_white_space_lookup() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end a UTF-8 whitespace character."""
    lookup = np.zeros((256, 256), bool)
    for character in filter(str.isspace, map(chr, range(0x3001))):
        *leading_bytes, last_byte = character.encode()
        lookup[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = True
    return lookup


_ENDS_WHITE_SPACE = _build_white_space_lookup()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before every space that is not preceded by whitespace.

    Returns the words and the index of each text's first word. The split is lossless: words keep their leading spaces.
    """
    data, offsets = to_byte_buffer(texts)
    spaces = np.flatnonzero(data == ord(" "))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = ~_ENDS_WHITE_SPACE[
        data.take(spaces - 2, mode="clip"), data.take(spaces - 1, mode="clip")
    ]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary)
    return to_binary_array(data, starts), np.searchsorted(starts, offsets)


class WordCache:
    """Tokenises batches of texts, passing only uncached words to `encode_words`.

    `encode_words` must return each word's token ids as packed 32-bit integers.
    """

    def __init__(self, encode_words: Callable[[list[str]], Iterable[bytes]]):
        self._encode_words = encode_words
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all `texts` and each text's start offset."""
        words, first_word_indices = split_words(texts)
        dictionary_array = words.dictionary_encode()
        distinct_words = dictionary_array.dictionary.to_numpy(
            zero_copy_only=False
        ).tolist()
        encoded = list(map(self._known.get, distinct_words))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for i, ids in zip(
            cache_misses,
            self._encode_words(
                [distinct_words[i].decode(errors="replace") for i in cache_misses]
            ),
        ):
            encoded[i] = self._known[distinct_words[i]] = ids
        if len(self._known) > CACHED_WORDS:
            self._known = dict(zip(distinct_words, encoded))
        data, offsets = to_byte_buffer(
            pa.array(encoded, pa.large_binary()).take(dictionary_array.indices)
        )
        return data.view(np.int32), offsets[first_word_indices] // 4
