import base64
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from pithead.llm.byte_pairs import SPLIT_PATTERN, BytePairEncoder
from pithead.llm.feistel import permute
from pithead.llm.queries import BYTE_PAIR_RANKS, tokenizer_path
from pithead.llm.token_shards import TokenShards, write_token_shards
from pithead.session import session_settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    with_conflicting_columns,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(seed, 9 * seed) for seed in range(20)),
    generate_text(0, 20_000),
    "twice",
    "twice",
    "no id",
]
IDS = [*range(len(TEXTS) - 3), 90, 90, None]
LAYOUT = {"sequence_length": 64, "sequences_per_shard": 100, "waves": 3}


@pytest.fixture(scope="module")
def encoder():
    return BytePairEncoder(tokenizer_path(BYTE_PAIR_RANKS))


@pytest.fixture(scope="module")
def library():
    entries = map(
        bytes.split, tokenizer_path(BYTE_PAIR_RANKS).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "whole texts", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def folder(spark, encoder, tmp_path_factory):
    folder = tmp_path_factory.mktemp("shards") / "epoch 1"
    docs = with_conflicting_columns(
        corpus(spark, TEXTS, IDS), "tokens", "slot", "shard", "start", "length"
    )
    write_token_shards(docs, str(folder), encoder, "a key", **LAYOUT)
    return folder


def read_shard_bytes(folder):
    return [path.read_bytes() for path in sorted(folder.glob("*.bin"))]


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_is_bijective(size):
    assert sorted(permute(np.arange(size), size, "a key")) == list(range(size))


def test_permutation_is_pseudorandom_keyed_and_supports_any_size():
    indices = np.arange(10_000)
    first, second = (permute(indices, len(indices), key) for key in ("one", "two"))
    assert abs(np.corrcoef(indices, first)[0, 1]) < 0.03
    assert abs(np.corrcoef(first[:-1], first[1:])[0, 1]) < 0.03
    assert (first == second).sum() < 10
    assert (
        permute(indices[40:50], len(indices), "one").tolist() == first[40:50].tolist()
    )
    assert 10**14 < permute(indices, 10**15, "one").max() < 10**15
    with pytest.raises(ValueError, match="below 5"):
        permute(indices, 5, "one")


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.text(max_size=30) | st.text("a1 \n\t'sé 　\x1c\x85.", max_size=30),
        max_size=5,
    )
)
def test_per_word_encoding_matches_tiktoken_on_full_text(encoder, library, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, offsets)[1:-1]] == [
        library.encode_ordinary(text) for text in texts
    ]


def test_inverting_permutation_recovers_all_texts(folder, library):
    shards = TokenShards.open(str(folder))
    sequences = np.stack(list(shards.read()))
    tokens = sequences[
        permute(np.arange(len(sequences)), len(sequences), "a key")
    ].ravel()
    assert set(tokens[shards.n_tokens :]) <= {shards.end_of_text}
    documents = np.split(
        tokens[: shards.n_tokens],
        np.flatnonzero(tokens[: shards.n_tokens] == shards.end_of_text) + 1,
    )
    assert Counter(
        library.decode(ids[:-1].tolist()) for ids in documents[:-1]
    ) == Counter(text or "" for text in TEXTS)


def test_shard_files_have_fixed_stride_and_match_index(spark, folder):
    shards = TokenShards.open(str(folder))
    shard_bytes = read_shard_bytes(folder)
    assert [len(content) for content in shard_bytes[:-1]] == [100 * 64 * 2] * (
        shards.n_shards - 1
    )
    index = shards.index(spark).collect()
    assert (
        sorted(row.slot for row in index)
        == sorted(row.sequence for row in index)
        == list(range(shards.n_sequences))
    )
    assert all(
        zlib.crc32(shard_bytes[row.shard][row.byte_offset :][: shards.stride])
        == row.crc32
        for row in index
    )
    assert sum(row.n_tokens for row in index) == shards.n_tokens
    assert {doc_id for row in index for doc_id in row.doc_ids} == set(IDS)


def test_read_resumes_from_any_slot(folder):
    shards = TokenShards.open(str(folder))
    all_sequences = [sequence.tolist() for sequence in shards.read()]
    for slot in (1, 100, 137, shards.n_sequences, shards.n_sequences + 1):
        assert [sequence.tolist() for sequence in shards.read(slot)] == all_sequences[
            slot:
        ]


def test_shard_files_depend_on_key_but_not_partitioning(
    spark, encoder, folder, tmp_path
):
    docs = corpus(spark, TEXTS[::-1], IDS[::-1]).repartition(5)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        write_token_shards(
            docs, str(tmp_path / "same"), encoder, "a key", **LAYOUT | {"waves": 1}
        )
        write_token_shards(
            docs,
            str(tmp_path / "other"),
            encoder,
            "another key",
            **LAYOUT | {"waves": 1},
        )
    assert (
        read_shard_bytes(tmp_path / "same")
        == read_shard_bytes(folder)
        != read_shard_bytes(tmp_path / "other")
    )


def test_handles_empty_input_and_rejects_overwriting_completed_output(
    spark, encoder, tmp_path
):
    shards = write_token_shards(corpus(spark, []), str(tmp_path), encoder, "a key")
    assert (list(shards.read()), shards.index(spark).collect()) == ([], [])
    with pytest.raises(FileExistsError):
        write_token_shards(corpus(spark, ["text"]), str(tmp_path), encoder, "a key")
