"""Binary trie self-join that finds all 64-bit fingerprints within a given Hamming distance of each other.

Trie nodes are traversed in pairs, and a pair is pruned once the distance between its prefixes exceeds a threshold.
If the bits are split into k + 1 blocks, then for two fingerprints within distance k, some rotation of the blocks has
no mismatch in the first block, at most one in the first two, and so on. So there is one trie per rotation, with a
threshold that starts at zero and grows by one per block. This limits the candidate pairs without missing any match.

Spark traverses the top levels of the tries until each node pair fits in a task. Tasks traverse the rest locally.
"""

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from pithead.llm.arrays import is_run_start
from pithead.llm.components import EDGE_SCHEMA, union_sets
from pithead.llm.scratch import materialize_to_scratch
from pithead.operators.joins import broadcast_if_small

BITS = 64
FINGERPRINTS_PER_TASK = 50_000
BITS_PER_SPLIT = 2
NODE_PAIRS_PER_BATCH = 1 << 16

# A node pair is identified by its trie rotation, its depth, the XOR of its two prefixes and the smaller prefix.
NODE_PAIR_KEYS = ["rotation", "depth", "difference", "prefix"]


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, per_task: int = FINGERPRINTS_PER_TASK
) -> DataFrame:
    """Return (`node`, `other`) edges that give the same connected components as all pairs within `max_distance`.

    The input must be materialised and have distinct `fingerprint` values. Each task returns a spanning forest rather
    than every matching pair, so a dense cluster produces no more rows than it has members.
    """
    if not 0 <= max_distance < BITS or per_task < 2:
        raise ValueError(
            f"The distance must be between 0 and {BITS - 1}, and a task must hold two fingerprints"
        )
    rotations = [
        BITS * block // (max_distance + 1) for block in range(max_distance + 1)
    ]
    paths = array(*[_rotate_left(col("fingerprint"), bits) for bits in rotations])
    depth = BITS // (max_distance + 1)
    members_df = _assign_node_pairs(
        fingerprints.select("fingerprint", posexplode(paths).alias("rotation", "path")),
        depth,
        0,
    )

    completed_dfs = []
    while not (
        oversized_df := _find_oversized_pairs(members_df, depth, per_task)
    ).isEmpty():
        flagged_df = members_df.join(
            broadcast_if_small(oversized_df), NODE_PAIR_KEYS, "left"
        )
        completed_dfs.append(
            flagged_df.filter(col("has_both_nodes").isNull()).drop("has_both_nodes")
        )
        bits = min(BITS_PER_SPLIT, BITS - depth)
        depth += bits
        differences = array(
            *[shiftleft("difference", bits) + xor_bits for xor_bits in range(1 << bits)]
        )
        children_df = _assign_node_pairs(
            flagged_df.filter("has_both_nodes").drop("has_both_nodes"),
            depth,
            explode(differences),
        )
        members_df = materialize_to_scratch(
            children_df.filter(
                bit_count("difference") <= _max_prefix_distance(depth, max_distance)
            ),
            "trie-level",
        )

    members_df = functools.reduce(DataFrame.unionByName, completed_dfs, members_df)
    num_tasks = max(1, math.ceil(members_df.count() / per_task))
    task_groups = members_df.withColumn(
        "task", pmod(xxhash64(*NODE_PAIR_KEYS), lit(num_tasks))
    ).groupBy("task")
    return materialize_to_scratch(
        task_groups.applyInArrow(
            lambda table: _build_spanning_forest(table, max_distance), EDGE_SCHEMA
        ),
        "links",
    )


def _max_prefix_distance(depth: int, max_distance: int) -> int:
    """Return the maximum Hamming distance allowed between the first `depth` bits of two paths."""
    return min(max_distance, (depth - 1) // (BITS // (max_distance + 1)))


def _rotate_left(value: Column, bits: int) -> Column:
    return (
        shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, BITS - bits))
        if bits
        else value
    )


def _assign_node_pairs(
    members_df: DataFrame, depth: int, difference: Column | int
) -> DataFrame:
    """Assign each fingerprint to the node pair formed by its own prefix and that prefix XOR `difference`."""
    node_prefix = shiftrightunsigned("path", BITS - depth)
    return (
        members_df.withColumn("difference", lit(difference))
        .withColumns(
            {"difference": col("difference").cast("long"), "depth": lit(depth)}
        )
        .withColumn(
            "prefix", least(node_prefix, node_prefix.bitwiseXOR(col("difference")))
        )
    )


def _find_oversized_pairs(
    members_df: DataFrame, depth: int, max_members: int
) -> DataFrame:
    node_prefix = shiftrightunsigned("path", BITS - depth)
    has_both_nodes = (col("difference") == 0) | (
        F.min(node_prefix) != F.max(node_prefix)
    )
    sizes_df = members_df.groupBy(*NODE_PAIR_KEYS).agg(
        count("*").alias("members"), has_both_nodes.alias("has_both_nodes")
    )
    return materialize_to_scratch(
        sizes_df.filter(col("members") > max_members).drop("members"), "crowded-nodes"
    )


def _build_spanning_forest(members: pa.Table, max_distance: int) -> pa.Table:
    """Build a spanning forest over the members of several node pairs. After sorting, each node is a row range."""
    columns = {name: members[name].to_numpy() for name in members.column_names}
    order = np.lexsort(
        [columns["path"].view(np.uint64), *(columns[name] for name in NODE_PAIR_KEYS)]
    )
    columns = {name: values[order] for name, values in columns.items()}
    paths = columns["path"].view(np.uint64)
    rows = np.arange(len(order))

    is_pair_start = np.logical_or.reduce(
        [is_run_start(columns[name]) for name in NODE_PAIR_KEYS]
    )
    starts = np.flatnonzero(
        is_pair_start
        | is_run_start(paths >> (BITS - columns["depth"]).astype(np.uint64))
    )
    ends = np.append(starts[1:], len(paths))
    self_pairs = np.flatnonzero(columns["difference"][starts] == 0)
    right_nodes = np.flatnonzero(~is_pair_start[starts])
    left = np.concatenate([self_pairs, right_nodes - 1])
    right = np.concatenate([self_pairs, right_nodes])
    node_pairs = np.stack(
        [starts[left], ends[left], starts[right], ends[right], np.zeros_like(left)]
    )

    roots = _traverse_node_pairs(paths, node_pairs.astype(np.int32), max_distance)
    fingerprints = columns["fingerprint"]
    is_non_root = roots != rows
    return pa.table(
        {"node": fingerprints[is_non_root], "other": fingerprints[roots[is_non_root]]}
    )


def _traverse_node_pairs(
    paths: np.ndarray, node_pairs: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the smallest row index in each row's connected component.

    Each column of `node_pairs` holds two row ranges and their mismatched bit count. Pairs whose rows are already all
    connected are skipped, which prunes most pairs in a dense cluster.
    """

    @functools.cache
    def get_cumulative_ones(depth: int) -> np.ndarray:
        return np.append(
            0, np.cumsum(paths >> np.uint64(BITS - 1 - depth) & np.uint64(1))
        ).astype(np.int32)

    stack = [(0, node_pairs)]
    roots = np.arange(len(paths))
    while stack:
        depth, pairs = stack.pop()
        are_leaves = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left_rows = pairs[0, are_leaves]
        right_rows = pairs[2, are_leaves]
        is_match = (
            np.bitwise_count(paths[left_rows] ^ paths[right_rows]) <= max_distance
        )
        union_sets(roots, left_rows[is_match], right_rows[is_match])
        run_ids = np.cumsum(is_run_start(roots))
        are_connected = (roots[pairs[0]] == roots[pairs[2]]) & (
            run_ids[pairs[0:3:2]] == run_ids[pairs[1:4:2] - 1]
        ).all(0)
        if (are_done := are_leaves | are_connected).all():
            continue

        left_start, left_end, right_start, right_end, distances = pairs[:, ~are_done]
        cumulative_ones = get_cumulative_ones(depth)
        left_split = left_end - (
            cumulative_ones[left_end] - cumulative_ones[left_start]
        )
        right_split = right_end - (
            cumulative_ones[right_end] - cumulative_ones[right_start]
        )
        children = np.hstack(
            [
                [*left, *right, distances + (left_bit != right_bit)]
                for left_bit, left in enumerate(
                    [(left_start, left_split), (left_split, left_end)]
                )
                for right_bit, right in enumerate(
                    [(right_start, right_split), (right_split, right_end)]
                )
            ]
        )
        is_valid = (
            (children[0] < children[1])
            & (children[2] < children[3])
            & (children[0] <= children[2])
        )
        children = children[
            :, is_valid & (children[4] <= _max_prefix_distance(depth + 1, max_distance))
        ]
        for start in range(0, children.shape[1], NODE_PAIRS_PER_BATCH):
            stack.append((depth + 1, children[:, start : start + NODE_PAIRS_PER_BATCH]))
    return roots
