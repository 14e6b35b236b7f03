"""Distributed connected components over an edge list, with no limit on component size."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, least

from pithead.llm.scratch import materialize_to_scratch
from pithead.operators.joins import skew_aware_join

EDGES_PER_TASK = 1_000_000
EDGE_SCHEMA = "node long, other long"


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` with `root`, the smallest node id in its connected component.

    `edges` should be a materialized edge list with columns `node` and `other`.

    In each iteration, every task first reduces its local edges to star graphs. If these assign conflicting roots, a
    large-star and a small-star step (Kiveris et al., 2014) merge them. The algorithm converges in a polylogarithmic
    number of iterations.
    """

    def reduce_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_batches = []
        for batch in batches:
            buffered_batches.append(batch)
            if sum(map(len, buffered_batches)) >= links_per_task:
                yield _reduce_to_star_edges(pa.Table.from_batches(buffered_batches))
                buffered_batches = []
        if buffered_batches:
            yield _reduce_to_star_edges(pa.Table.from_batches(buffered_batches))

    while True:
        num_partitions = max(1, math.ceil(edges.count() / links_per_task))
        edges = materialize_to_scratch(
            edges.coalesce(num_partitions).mapInArrow(reduce_to_stars, EDGE_SCHEMA),
            "stars",
        )
        candidate_roots = edges.select(
            explode(array("node", "other")).alias("node"), "other"
        )
        roots = materialize_to_scratch(
            candidate_roots.groupBy("node").agg(
                F.min("other").alias("root"), F.max("other").alias("rival")
            ),
            "roots",
        )
        if roots.filter(col("root") != col("rival")).isEmpty():
            return roots.drop("rival")
        symmetric_edges = edges.union(edges.select("other", "node"))
        edges = _link_to_min_neighbour(
            edges.select(col("other").alias("node"), col("node").alias("other")),
            symmetric_edges,
        )
        edges = _link_to_min_neighbour(
            edges.union(edges.select("node", "node").distinct()), edges
        )


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of each (`left`, `right`) index pair in place with a vectorized union-find.

    On entry and on return, `roots` maps each index to the smallest index in its set.
    """
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _reduce_to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    nodes, endpoint_indices = np.unique(
        [edges["node"].to_numpy(), edges["other"].to_numpy()], return_inverse=True
    )
    roots = np.arange(len(nodes))
    union_sets(roots, *endpoint_indices.reshape(2, -1))
    is_leaf = roots != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_leaf], "other": nodes[roots[is_leaf]]})


def _link_to_min_neighbour(edges: DataFrame, neighbours: DataFrame) -> DataFrame:
    """For each edge, connect `other` to the smallest id among `node` and that node's `neighbours`."""
    min_neighbours = neighbours.groupBy("node").agg(
        least(F.min("other"), col("node")).alias("lowest")
    )
    updated_edges = (
        skew_aware_join(edges, min_neighbours, ["node"])
        .select("other", "lowest")
        .toDF("node", "other")
    )
    return materialize_to_scratch(
        updated_edges.filter(col("node") != col("other")).distinct(), "links"
    )
