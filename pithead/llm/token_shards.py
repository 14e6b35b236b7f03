"""Binary shards of token ids, stored in final training order for sequential reads."""

import dataclasses
import json
import math
import uuid
from collections.abc import Iterator
from itertools import accumulate
from urllib.parse import quote
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    expr,
    get,
    greatest,
    length,
    shiftright,
    substring,
    xxhash64,
)

from pithead.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    is_run_start,
    iter_text_slices,
)
from pithead.llm.byte_pairs import BytePairEncoder
from pithead.llm.documents import document_key
from pithead.llm.expressions import literal_array
from pithead.llm.feistel import permute
from pithead.llm.scratch import SCRATCH_WRITE_CONF, working_tables
from pithead.operators.frames import with_column_evaluated_once
from pithead.session import session_settings, get_shuffle_partitions
from pithead.storage import SharedPath, Stage

BATCH_BYTES = 4 << 20
MANIFEST = "manifest.json"
INDEX_SCHEMA = "slot long, sequence long, shard long, byte_offset long, n_tokens long, crc32 long, doc_ids array<long>"


@dataclasses.dataclass(frozen=True)
class TokenShards:
    """A completed set of shards. Files contain only fixed-length sequences, so any slot can be read with one seek."""

    folder: str
    key: str
    token_type: str
    end_of_text: int
    sequence_length: int
    sequences_per_shard: int
    n_tokens: int
    index_name: str

    @classmethod
    def open(cls, folder: str) -> "TokenShards":
        """Load the manifest from an absolute path or URI. Neither this method nor `read` needs a Spark session."""
        file_system, path = _resolve_filesystem(folder)
        with file_system.open_input_stream(f"{path}/{MANIFEST}") as manifest:
            return cls(**json.loads(manifest.read()) | {"folder": folder})

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.token_type).itemsize

    def location(self, shard: int) -> str:
        return f"{self.folder}/shard-{shard:07d}.bin"

    def read(self, first_slot: int = 0) -> Iterator[np.ndarray]:
        """Yield sequences in training order. To resume, set `first_slot` to the number already consumed."""
        first_shard, slot_offset = divmod(first_slot, self.sequences_per_shard)
        for shard in range(first_shard, self.n_shards):
            file_system, path = _resolve_filesystem(self.location(shard))
            with file_system.open_input_file(path) as file:
                file.seek(
                    min(slot_offset * self.stride, file.size())
                    if shard == first_shard
                    else 0
                )
                while content := file.read(self.stride):
                    yield np.frombuffer(content, self.token_type)

    def index(self, spark: SparkSession) -> DataFrame:
        """Read each sequence's `slot`, pre-permutation number, location, unpadded token count, CRC and document ids."""
        return spark.read.schema(INDEX_SCHEMA).parquet(
            f"{self.folder}/{self.index_name}"
        )


def write_token_shards(
    docs: DataFrame,
    folder: str,
    encoder: BytePairEncoder,
    key: str,
    sequence_length: int = 2048,
    sequences_per_shard: int = 8192,
    waves: int = 4,
) -> TokenShards:
    """Tokenise all texts, pack them into sequences and write those to `folder` in an order determined by `key`.

    Each row produces its tokens followed by an end-of-text token. Null or empty texts produce only that token, and
    duplicate rows are kept. Rows are concatenated in hash order, and the last sequence is padded with end-of-text
    tokens. Sequence i goes to slot `permute(i)`, and each shard is a range of slots. The files are deterministic
    regardless of retries and of the order or partitioning of `docs`.

    Shards are written in `waves` to limit the size of each shuffle. The manifest is written last, and
    `FileExistsError` is raised if one already exists. PyArrow must be able to write to the folder from every executor.
    """
    spark = docs.sparkSession
    manifest = SharedPath(spark, f"{folder}/{MANIFEST}")
    if manifest.exists():
        raise FileExistsError(f"{folder} already holds token shards")
    token_type = "<u2" if encoder.end_of_text < 1 << 16 else "<u4"
    with working_tables(spark) as stage:
        tokens_df, n_tokens = _build_token_stream(docs, encoder, token_type, stage)
        shards = TokenShards(
            folder=SharedPath(spark, folder).uri(),
            key=key,
            token_type=token_type,
            end_of_text=encoder.end_of_text,
            sequence_length=sequence_length,
            sequences_per_shard=sequences_per_shard,
            n_tokens=n_tokens,
            index_name=f"index-{uuid.uuid4().hex}",
        )
        _write_in_waves(_pieces(tokens_df, shards), shards, waves)
    manifest.publish_text(json.dumps(dataclasses.asdict(shards)))
    return shards


def _build_token_stream(
    docs: DataFrame, encoder: BytePairEncoder, token_type: str, stage: Stage
) -> tuple[DataFrame, int]:
    """Return each row's `tokens`, global `start` offset and `length`, along with the total token count."""
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)
    bytes_per_token = np.dtype(token_type).itemsize

    @arrow_udf("binary")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in iter_text_slices(texts, BATCH_BYTES):
                ids, offsets = broadcast_encoder.value.encode(texts[rows])
                ids_with_eot = np.insert(
                    ids.astype(token_type),
                    offsets[1:],
                    broadcast_encoder.value.end_of_text,
                )
                yield to_binary_array(
                    ids_with_eot, (offsets + np.arange(len(offsets))) * bytes_per_token
                ).cast(pa.binary())

    # Hashes are uniform, so equal-width ranges need no sampling and avoid skew from large sources or duplicate texts.
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    window_spec = (
        Window.partitionBy("part")
        .orderBy("order", "doc_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    tokens_df = stage(
        docs.select(
            col("doc_id").cast("long"),
            xxhash64(document_key()).alias("order"),
            encode_texts("text"),
        )
        .toDF("doc_id", "order", "tokens")
        .withColumn("length", (length("tokens") / bytes_per_token).cast("long"))
        .withColumn(
            "part",
            shiftright((shiftright("order", 32) + (1 << 31)) * num_partitions, 32).cast(
                "int"
            ),
        )
        .repartitionById(num_partitions, "part")
        .select(
            "doc_id",
            "part",
            "length",
            "tokens",
            (F.sum("length").over(window_spec) - col("length")).alias("start"),
        )
    )
    token_counts = dict(tokens_df.groupBy("part").sum("length").collect())
    partition_offsets = list(
        accumulate((token_counts.get(i, 0) for i in range(num_partitions)), initial=0)
    )
    return (
        tokens_df.withColumn(
            "start", col("start") + get(literal_array(partition_offsets), "part")
        ),
        partition_offsets[-1],
    )


def _pieces(tokens_df: DataFrame, shards: TokenShards) -> DataFrame:
    """Split each row's tokens at sequence boundaries and assign each segment a slot and shard."""

    @arrow_udf("long")
    def compute_slots(sequences: pa.Array) -> pa.Array:
        return pa.array(permute(sequences.to_numpy(), shards.n_sequences, shards.key))

    seq_len = shards.sequence_length
    bytes_per_token = np.dtype(shards.token_type).itemsize
    start = greatest("start", col("sequence") * seq_len)
    segment = substring(
        "tokens",
        ((start - col("start")) * bytes_per_token + 1).cast("int"),
        (((col("sequence") + 1) * seq_len - start) * bytes_per_token).cast("int"),
    )
    sequences = expr(
        f"sequence(start DIV {seq_len}, (start + length - 1) DIV {seq_len})"
    )
    segments_df = tokens_df.withColumn("sequence", explode(sequences))
    segments_df = segments_df.select(
        "doc_id", "sequence", start.alias("start"), segment.alias("tokens")
    )
    with_slots_df = with_column_evaluated_once(
        segments_df, "slot", compute_slots("sequence")
    )
    return with_slots_df.withColumn(
        "shard", expr(f"CAST(slot DIV {shards.sequences_per_shard} AS int)")
    )


def _write_in_waves(segments_df: DataFrame, shards: TokenShards, waves: int) -> None:
    index_folder = f"{shards.folder}/{shards.index_name}"
    shards_per_wave = max(1, math.ceil(shards.n_shards / waves))
    SharedPath(segments_df.sparkSession, index_folder).create_folder()
    for first_shard in range(0, shards.n_shards, shards_per_wave):
        wave_df = segments_df.filter(
            col("shard").between(first_shard, first_shard + shards_per_wave - 1)
        ).repartitionById(shards_per_wave, "shard")
        index_df = wave_df.groupBy("shard").applyInArrow(
            lambda table: _write_shard(table, shards), INDEX_SCHEMA
        )
        with session_settings(segments_df.sparkSession, SCRATCH_WRITE_CONF):
            index_df.write.mode("append").parquet(index_folder)


def _write_shard(segments: pa.Table, shards: TokenShards) -> pa.Table:
    """Write one shard file and return its index. The write is atomic and idempotent."""
    segments = segments.sort_by([("slot", "ascending"), ("start", "ascending")])
    shard = segments["shard"][0].as_py()
    slots = segments["slot"].to_numpy()
    data, offsets = to_byte_buffer(segments["tokens"].combine_chunks())
    bounds = np.append(np.flatnonzero(is_run_start(slots)), len(slots))
    token_counts = np.diff(offsets[bounds]) // np.dtype(shards.token_type).itemsize
    sequences = np.full(
        (len(token_counts), shards.sequence_length),
        shards.end_of_text,
        shards.token_type,
    )
    sequences[np.arange(shards.sequence_length) < token_counts[:, None]] = data.view(
        shards.token_type
    )

    file_system, path = _resolve_filesystem(shards.location(shard))
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    with file_system.open_output_stream(temp_path) as file:
        file.write(sequences.data)
    file_system.move(temp_path, path)
    return pa.table(
        {
            "slot": slots[bounds[:-1]],
            "sequence": segments["sequence"].take(bounds[:-1]),
            "shard": np.full(len(token_counts), shard),
            "byte_offset": np.arange(len(token_counts)) * shards.stride,
            "n_tokens": token_counts,
            "crc32": [crc32(sequence) for sequence in sequences],
            "doc_ids": pa.ListArray.from_arrays(
                bounds.astype(np.int32), segments["doc_id"].combine_chunks()
            ),
        }
    )


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Return the filesystem and path for `location`. Spark leaves URIs unescaped, so URL-encode them for PyArrow."""
    return FileSystem.from_uri(
        location if location.startswith("/") else quote(location, safe="/:@")
    )
