"""Byte-level BPE tokenisation from a file of merge ranks."""

import base64
from array import array
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from pithead.llm.words import WordCache

# GPT-2 pre-tokenisation pattern. Matches never cross a `split_words` boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class BytePairEncoder:
    """BPE encoder for a `.tiktoken` vocabulary. The document separator `end_of_text` is the highest rank plus one."""

    def __init__(self, ranks_path: str | Path):
        entries = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self.end_of_text = max(self._ranks.values()) + 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts` and each text's start offset. Nulls are treated as empty."""
        return self._words.encode(texts)

    @cached_property
    def _words(self) -> WordCache:
        encoding = tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

        def encode_words(words: list[str]) -> Iterator[bytes]:
            return (
                array("i", token_ids).tobytes()
                for token_ids in map(encoding.encode_ordinary, words)
            )

        return WordCache(encode_words)

    def __getstate__(self) -> dict:
        """Exclude the word cache from the pickled state so that each worker builds its own."""
        return {name: value for name, value in vars(self).items() if name != "_words"}
