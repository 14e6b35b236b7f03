"""Equi-joins that mitigate skew by distributing hot keys across tasks.

Broadcast hints are only used when the row count is bounded or has been checked.
"""

import functools
import operator
from collections import defaultdict
from collections.abc import Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    date_from_unix_date,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    shiftright,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, IntegralType

from pithead.session import get_shuffle_partitions

SALTS = 16
ROWS_PER_SALT = 256
BROADCAST_ROWS = 1_000_000
FEW_KEYS = 20_000
TILE_ROWS = 256
MAX_SPANS = 24
MAX_BUCKETS = 1024
BUCKET_BITS = 10


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    salts: int = SALTS,
) -> DataFrame:
    """Join `facts` to a `lookup` with few rows per key, salting each join key into `salts` buckets.

    `how` is inner, left, left_semi or left_anti. The salt is a hash of the row, so task retries are
    deterministic. Both sides end in a plain shuffle, which lets adaptive query execution (AQE) split partitions
    that are still skewed; it cannot do so when the lookup is an aggregate on the join key.

    The lookup is replicated with `unpivot` because Spark includes those copies in its broadcast size estimate.
    The estimate ignores rows added by `explode`, so Spark would broadcast `salts` times the expected rows.
    """
    salted_facts = facts.withColumn("_salt", pmod(F.hash(*facts.columns), lit(salts)))
    salt_cols = [lit(salt).alias(f"_salt_{salt}") for salt in range(salts)]
    replicated_lookup = lookup.unpivot(
        lookup.columns, salt_cols, "_copy", "_salt"
    ).drop("_copy")
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def skew_aware_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like `salted_join`, but first count the rows per key in `facts`, which should be materialized.

    A hot key's salt count is roughly proportional to its row count, capped at the number of shuffle partitions.
    Lookup rows for other keys are not replicated. The number of keys larger than an average partition cannot
    exceed the partition count, which bounds the data collected to the driver.
    """
    num_partitions = get_shuffle_partitions(facts.sparkSession)
    key_hash = xxhash64(*keys)
    lookup = lookup.withColumns(
        {key: col(key).cast(facts.schema[key].dataType) for key in keys}
    )
    hot_key_counts = (
        facts.groupBy(key_hash).count().filter(col("count") > ROWS_PER_SALT)
    )
    hashes_by_salt_count = defaultdict(list)
    for hash_value, row_count in hot_key_counts.orderBy(desc("count")).take(
        num_partitions
    ):
        hashes_by_salt_count[
            min(num_partitions, 1 << (row_count // ROWS_PER_SALT).bit_length())
        ].append(hash_value)
    salts = coalesce(
        *[when(key_hash.isin(hashes), n) for n, hashes in hashes_by_salt_count.items()],
        lit(1),
    )
    salted_facts = facts.withColumn("_salt", pmod(xxhash64(*facts.columns), salts))
    replicated_lookup = lookup.withColumn("_salt", explode(sequence(lit(0), salts - 1)))
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if `df` has at most `max_rows` rows; otherwise leave it to be shuffled.

    Triggers a count. `df` should be narrow and materialized.
    """
    return broadcast(df) if df.count() <= max_rows else df


def hint_shuffle_if_large(df: DataFrame) -> DataFrame:
    """Count a materialized `df` and add a sort-merge join hint if it has more than `FEW_KEYS` rows.

    Spark estimates from file size, and sorted keys compress so well that it would broadcast millions of them.
    """
    return df if df.count() <= FEW_KEYS else df.hint("merge")


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], many_per_key: bool = False
) -> DataFrame:
    """Return the rows of the stored table `df` whose keys occur in `keys_df` (a left semi join).

    `keys_df` is read twice and should be materialized. The first key must be a date or an integer. Its value
    ranges are pushed down to the scan, which enables data skipping on files sorted by it. Only small key sets
    are broadcast, in which case no salting is needed.
    """
    range_filter, count = _key_range_filter_and_count(keys_df, keys)
    join_fn = salted_join if many_per_key and count > FEW_KEYS else DataFrame.join
    distinct_keys = (
        keys_df.select(*keys)
        .distinct()
        .hint("merge" if count > FEW_KEYS else "broadcast")
    )
    return join_fn(
        df.filter(range_filter), distinct_keys, list(keys), "left_semi"
    ).select(*df.columns)


def key_range_filter(keys_df: DataFrame, keys: Sequence[str]) -> Column:
    """Return only the scan predicate of `filter_by_keys`, for use when a later join does the exact matching."""
    return _key_range_filter_and_count(keys_df, keys)[0]


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Count the rows per key on each side, then join with `tiled_join_with_counts`.

    Counting means both inputs are read twice, so materialize any that are expensive to compute. Counts are
    joined back only for keys that exceed one tile, and usually there are none.
    """
    keys, count_cols = list(keys), ["_left_rows", "_right_rows"]
    tagged_keys = left.select(*keys, lit(True).alias("_left")).union(
        right.select(*keys, lit(False))
    )
    hot_key_counts = (
        tagged_keys.groupBy(*keys)
        .agg(
            count_if(col("_left")).alias(count_cols[0]),
            count_if(~col("_left")).alias(count_cols[1]),
        )
        .filter(greatest(*count_cols) > tile_rows)
    )
    left, right = (
        side.join(hot_key_counts, keys, "left").fillna(0, count_cols)
        for side in (left, right)
    )
    return tiled_join_with_counts(left, right, keys, *count_cols, how, tile_rows).drop(
        *count_cols
    )


def tiled_join_with_counts(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_count_col: str,
    right_count_col: str,
    how: str = "inner",
    tile_rows: int = TILE_ROWS,
    placement: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left many-to-many join that distributes each hot key's output across tasks.

    Both inputs must have `left_count_col` and `right_count_col`, holding the key's row count on each side. A key
    with more than `tile_rows` rows is split into a grid of tiles. Each left row is replicated across one grid row
    and each right row across one grid column, so every matching pair occurs in exactly one tile. Rows of smaller
    keys are not replicated.

    Tiles are hash-partitioned by default. With a `placement` from `allocate_date_partitions`, they are
    range-partitioned so that each output partition covers a key range.
    """
    count_cols = {"_tile_row": left_count_col, "_tile_column": right_count_col}
    tile_counts = {
        axis: greatest(ceil(col(name) / tile_rows), lit(1))
        for axis, name in count_cols.items()
    }

    def assign_tiles(
        side: DataFrame, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        return side.select(
            "*",
            pmod(xxhash64(*side.columns), tile_counts[hashed_axis]).alias(hashed_axis),
            explode(sequence(lit(0), tile_counts[replicated_axis] - 1)).alias(
                replicated_axis
            ),
        )

    def repartition_by_placement(side: DataFrame) -> DataFrame:
        df = side.join(broadcast(placement), placement.columns[0])
        tile_offset = (
            F.hash(*keys)
            + col("_tile_row") * tile_counts["_tile_column"]
            + col("_tile_column")
        )
        partition_id = col("_first_task") + pmod(tile_offset, col("_tasks"))
        return df.select(
            *side.columns, partition_id.cast("int").alias("_task")
        ).repartitionById(num_partitions, "_task")

    # Set the partition count explicitly because AQE sizes partitions by their input and ignores join fan-out.
    join_keys = [*keys, *tile_counts]
    num_partitions = get_shuffle_partitions(left.sparkSession)
    left_tiles = assign_tiles(left, "_tile_row", "_tile_column")
    right_tiles = assign_tiles(right, "_tile_column", "_tile_row").withColumn(
        "_matched", lit(True)
    )
    if placement is None:
        left_tiles = left_tiles.repartition(num_partitions, *join_keys)
    else:
        left_tiles = repartition_by_placement(left_tiles)
        right_tiles = repartition_by_placement(right_tiles)
        join_keys = [*join_keys, "_task"]
    joined = left_tiles.join(
        right_tiles.drop(left_count_col, right_count_col), join_keys, how
    )
    if how == "left":
        # Drop spurious unmatched rows: a tile's right side can be empty even though the key matches in other tiles.
        joined = joined.filter(
            col("_matched").isNotNull() | (col(right_count_col) <= tile_rows)
        )
    return joined.drop(*tile_counts, "_matched", "_task")


def allocate_date_partitions(df: DataFrame, date_col: str, weight: Column) -> DataFrame:
    """Allocate a contiguous range of partitions to each date, in proportion to its total `weight`.

    The result has one row per date, so it is small enough to collect and broadcast.
    """
    spark = df.sparkSession
    weights = (
        df.groupBy(date_col)
        .agg(F.sum(weight.cast("double")).alias("weight"))
        .toArrow()
        .sort_by(date_col)
    )
    shares = (
        weights["weight"].to_numpy()
        * get_shuffle_partitions(spark)
        / weights["weight"].to_numpy().sum()
    )
    start_ids = np.minimum(
        np.cumsum(shares) - shares, get_shuffle_partitions(spark) - 1
    ).astype(np.int64)
    counts = np.maximum(np.diff(start_ids, append=get_shuffle_partitions(spark)), 1)
    return spark.createDataFrame(
        pa.table(
            {date_col: weights[date_col], "_first_task": start_ids, "_tasks": counts}
        )
    )


def _key_range_filter_and_count(
    df: DataFrame, keys: Sequence[str]
) -> tuple[Column, int]:
    """Return a range predicate covering all rows of `df` with no null key columns, and the count of those rows.

    The predicate combines ranges of the first key, split at its widest gaps, with min/max bounds on other integer keys.
    """
    is_date = isinstance(df.schema[keys[0]].dataType, DateType)
    numeric_key, to_key_type = (
        (unix_date(keys[0]), date_from_unix_date) if is_date else (col(keys[0]), lit)
    )
    id_cols = [
        key for key in keys[1:] if isinstance(df.schema[key].dataType, IntegralType)
    ]
    min_max_aggs = [
        array(F.min(value), F.max(value)) for value in (numeric_key, *id_cols)
    ]
    for bits in range(0 if is_date else BUCKET_BITS, 64, BUCKET_BITS):
        grouped = (
            df.dropna(subset=list(keys))
            .groupBy(shiftright(numeric_key, bits))
            .agg(F.count("*"), *min_max_aggs)
        )
        if len(buckets := grouped.take(MAX_BUCKETS + 1)) <= MAX_BUCKETS:
            break
    if not buckets:
        return lit(False), 0

    _, counts, spans, *id_ranges = zip(*sorted(buckets))
    gaps = [
        (prev[1], curr[0]) for prev, curr in pairwise(spans) if curr[0] - prev[1] > 1
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_SPANS - 1]
    bounds = [
        to_key_type(lit(bound))
        for bound in (spans[0][0], *chain(*sorted(widest_gaps)), spans[-1][1])
    ]
    first_key_filter = functools.reduce(
        operator.or_, map(col(keys[0]).between, bounds[::2], bounds[1::2])
    )
    id_filters = [
        col(key).between(min(chain(*ranges)), max(chain(*ranges)))
        for key, ranges in zip(id_cols, id_ranges)
    ]
    return functools.reduce(operator.and_, id_filters, first_key_filter), sum(counts)
