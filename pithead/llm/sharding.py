"""Shards of near-equal bytes by histogram sort, in built-in functions only."""

import math
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    get,
    octet_length,
    row_number,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from pithead.llm.documents import text_or_empty, unique_column_name
from pithead.llm.expressions import count_at_most, literal_array
from pithead.llm.scratch import materialize_to_scratch
from pithead.session import get_shuffle_partitions

ID_BYTES = 8
TEXT_BITS, ID_BITS = 38, 24
KEY_LIMIT = 1 << (TEXT_BITS + ID_BITS)
FIRST_PROBES_PER_PART, PROBES_PER_CELL = 4, 64

# A splitter inside a shard only shares out work, so it may miss its place by this share of a part.
PART_TOLERANCE = 0.25


class HistogramBin(NamedTuple):
    """The rows between two neighbouring probes: their lowest and highest key, bytes and number."""

    low: int
    high: int
    size: int
    rows: int


class Splitter(NamedTuple):
    key: int
    rows_below: int


def assign_shards(docs: DataFrame, shards: int, tolerance: float = 0.001) -> DataFrame:
    """Add or replace `size`, `shard` and `slot`, the row's gapless position from 0 in its shard.

    The size is the text's UTF-8 bytes, none if it is null, plus 8. Rows are ordered by a hash of the text and then
    of the id, so sources are mixed and equal texts lie together; a group of copies is cut only where the balance
    demands it. Each boundary lies within `tolerance` times a shard's ideal size of its ideal place, or as near as
    whole documents allow. Repeated rows get neighbouring slots, and with few rows some shards stay empty.

    The rows are exchanged once. A shard is cut into as many parts as keep all tasks busy; the exact number of rows
    below each part's splitter turns positions in a part into slots.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    key = unique_column_name(docs, "_key")
    part = unique_column_name(docs, "_part")
    keyed = docs.withColumns(
        {
            key: _sort_key(),
            "size": octet_length(text_or_empty()).cast("long") + ID_BYTES,
        }
    )
    parts_per_shard = math.ceil(get_shuffle_partitions(docs.sparkSession) / shards)
    parts = shards * parts_per_shard
    tolerances = [
        PART_TOLERANCE if cut % parts_per_shard else tolerance * parts_per_shard
        for cut in range(1, parts)
    ]
    splitters = find_splitters(
        materialize_to_scratch(keyed.select(col(key).alias("key"), "size"), "sizes"),
        tolerances,
    )

    rows_below = [0, *(splitter.rows_below for splitter in splitters)]
    first_slots = [
        rows - rows_below[index - index % parts_per_shard]
        for index, rows in enumerate(rows_below)
    ]
    position = (
        row_number().over(Window.partitionBy(part).orderBy(key, "doc_id", "size")) - 1
    )
    return (
        keyed.withColumn(
            part, count_at_most([splitter.key for splitter in splitters], col(key))
        )
        .repartitionById(parts, part)
        .withColumn("shard", floor(col(part) / parts_per_shard).cast("int"))
        .withColumn("slot", get(literal_array(first_slots), col(part)) + position)
        .drop(key, part)
    )


def write_shards(
    docs: DataFrame, folder: str, shards: int, tolerance: float = 0.001
) -> None:
    """Store `assign_shards` as Parquet in the new `folder`, with one subfolder per shard and files in slot order."""
    placed = assign_shards(docs, shards, tolerance)
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )


def find_splitters(sizes: DataFrame, tolerances: Sequence[float]) -> list[Splitter]:
    """The keys that cut rows of `key` and `size` into parts of equal bytes, each within its share of a part.

    Each round counts the exact bytes between all probes. Only the cells that hold a boundary's ideal place, and
    whose ends both miss it by more than the tolerance, get new probes. So what is collected depends on the number of
    parts and not on that of rows.
    """
    parts = len(tolerances) + 1
    cells = _compute_histogram(
        sizes, [HistogramBin(0, KEY_LIMIT - 1, 0, 0)], FIRST_PROBES_PER_PART * parts
    )
    if not cells:
        return [Splitter(KEY_LIMIT, 0)] * (parts - 1)
    while True:
        below = list(accumulate((cell.size for cell in cells), initial=0))
        cuts, too_wide = [], set()
        for index, tolerance in enumerate(tolerances, 1):
            target = below[-1] * index / parts
            at = bisect_right(below, target) - 1
            miss, cut = min((target - below[at], at), (below[at + 1] - target, at + 1))
            cuts.append(cut)
            if miss > tolerance * below[-1] / parts and cells[at].low < cells[at].high:
                too_wide.add(cells[at])
        if not too_wide:
            keys = [*(cell.low for cell in cells), KEY_LIMIT]
            rows_below = list(accumulate((cell.rows for cell in cells), initial=0))
            return [Splitter(keys[cut], rows_below[cut]) for cut in cuts]
        cells = sorted(
            [
                *set(cells) - too_wide,
                *_compute_histogram(sizes, sorted(too_wide), PROBES_PER_CELL),
            ]
        )


def _compute_histogram(
    sizes: DataFrame, cells: Sequence[HistogramBin], probes: int
) -> list[HistogramBin]:
    """Cut each of the ascending `cells` at evenly spaced probes, and measure the pieces that have rows."""
    lows = [cell.low for cell in cells]
    highs = [cell.high for cell in cells]
    steps = [(cell.high - cell.low) // probes + 1 for cell in cells]
    low, high, step = (
        get(literal_array(values), col("cell")) for values in (lows, highs, steps)
    )
    pieces = (
        sizes.withColumn("cell", count_at_most(lows, col("key")) - 1)
        .filter(col("key") <= high)
        .groupBy((col("key") - (col("key") - low) % step).alias("probe"))
        .agg(F.min("key"), F.max("key"), F.sum("size"), count("*"))
    )
    return sorted(HistogramBin(*piece[1:]) for piece in pieces.collect())


def _sort_key() -> Column:
    by_text = shiftrightunsigned(xxhash64(text_or_empty()), 64 - TEXT_BITS)
    return shiftleft(by_text, ID_BITS) + shiftrightunsigned(
        xxhash64("doc_id"), 64 - ID_BITS
    )
