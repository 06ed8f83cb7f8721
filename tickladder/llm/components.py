"""Connected components via alternating large-star and small-star steps (Kiveris et al., 2014)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickladder.llm.frames import Store, force_shuffle_join


def connected_components(adjacency: DataFrame, store: Store) -> DataFrame:
    """Map each connected `node` to its component's `root`, the minimum node. Roots are omitted.

    Each row of `adjacency` has a `node` and its adjacency list, `others`. Each batch is first
    reduced to a spanning forest to avoid shuffling every edge of a dense component.
    """
    forests = adjacency.select("node", "others").mapInArrow(
        _build_spanning_forests, "node bigint, root bigint"
    )
    edges = store(forests.distinct(), "links")
    while True:
        symmetric_edges = edges.union(edges.select("root", "node"))
        nodes = store(_find_min_neighbours(symmetric_edges), "nodes")
        if nodes.filter("least < node AND degree > 1").isEmpty():
            return edges
        large_star = symmetric_edges.filter("root > node").join(
            force_shuffle_join(nodes), "node"
        )
        edges = store(_linked(large_star, "root", "least"), "large-stars")
        nodes = store(_find_min_neighbours(edges), "nodes")
        small_star = edges.join(force_shuffle_join(nodes), "node").select(
            "root", "least"
        )
        edges = store(
            _linked(small_star.union(nodes.select("node", "least")), "root", "least"),
            "links",
        )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    min_node = F.least(F.min("root"), F.col("node"))
    return edges.groupBy("node").agg(
        min_node.alias("least"), F.count("*").alias("degree")
    )


def _linked(df: DataFrame, node_col: str, root_col: str) -> DataFrame:
    return (
        df.select(node_col, root_col)
        .toDF("node", "root")
        .filter("node != root")
        .distinct()
    )


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        neighbours = batch["others"]
        sources = np.repeat(
            batch["node"].to_numpy(), pc.list_value_length(neighbours).to_numpy()
        )
        endpoints = np.concatenate([sources, neighbours.flatten().to_numpy()])
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = nodes[find_component_roots(len(nodes), *np.split(node_indices, 2))]
        yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return each node's component root using vectorised union-find.

    Each iteration attaches roots to their smallest lower-numbered neighbour and compresses paths.
    """
    parent = np.arange(n_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        src, dst = parent[src], parent[dst]
        src, dst = src[src != dst], dst[src != dst]
    return parent
