"""Connected components by repeated contraction (Boegeholz et al., ICDE 2020).

In each pass, every task contracts the nodes connected by its local edges into the one with the lowest
random rank. The edges are then relabelled with the contracted nodes. The graph shrinks by a constant
factor per pass, so the number of passes is logarithmic even for long chains.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, xxhash64

from jobloom.operators.skew import is_small, join_lookup
from jobloom.workspace import materialize, materialize_with_aggregates

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of edges that a task buffers at a time.
BLOCK_EDGES = 250_000


def _find_roots(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Run union-find on the edges ``a``-``b`` and return the minimum zero-based index in each node's component."""
    parents = np.arange(num_nodes)
    while len(a):
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        roots_differ = parents[a] != parents[b]
        a = parents[a[roots_differ]]
        b = parents[b[roots_differ]]
    return parents


def _iter_edge_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= BLOCK_EDGES:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _label_block_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label each node with the lowest-ranked node in its component, within each bounded block of edges."""
    for edges in _iter_edge_blocks(batches):
        endpoints = [
            pa.table({"node": edges[side], "rank": edges[f"rank_{side}"]})
            for side in "ab"
        ]
        nodes = (
            pa.concat_tables(endpoints)
            .group_by(["rank", "node"], use_threads=False)
            .aggregate([])
        )
        nodes = nodes.sort_by([("rank", "ascending"), ("node", "ascending")])
        a, b = (pc.index_in(edges[side], nodes["node"]).to_numpy() for side in "ab")
        roots = nodes.take(_find_roots(a, b, len(nodes)))
        yield from pa.table(
            {"node": nodes["node"], "rank": roots["rank"], "component": roots["node"]}
        ).to_batches()


def _label_local_components(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each ``node`` a ``component`` label: the lowest-ranked root that any task found for it."""
    ranked_edges = edges.select(
        xxhash64(lit(seed), "a").alias("rank_a"),
        "a",
        xxhash64(lit(seed), "b").alias("rank_b"),
        "b",
    )
    node_type = edges.schema["a"].dataType.simpleString()
    return (
        ranked_edges.mapInArrow(
            _label_block_components,
            f"node {node_type}, rank bigint, component {node_type}",
        )
        .groupBy("node")
        .agg(F.min(struct("rank", "component"))["component"].alias("component"))
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = join_lookup(df, labels.toDF(column, "_label"), [column], "left")
    return joined.withColumn(column, coalesce("_label", column)).select(df.columns)


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return the connected ``component`` label of each ``node`` that has an edge to another node."""
    label_stack = []
    while True:
        distinct_edges = edges.select("a", "b").filter(col("a") != col("b")).distinct()
        edges, (num_edges,) = materialize_with_aggregates(distinct_edges, count("*"))
        if not num_edges:
            break
        if num_edges <= BLOCK_EDGES and is_small(edges):
            # The remaining edges fit in one block, so a single task can finish the contraction.
            label_stack.append(
                materialize(
                    _label_local_components(edges.coalesce(1), seed=len(label_stack))
                )
            )
            break
        label_stack.append(
            materialize(
                _label_local_components(
                    edges.hint("rebalance", "b"), seed=len(label_stack)
                )
            )
        )
        edges = _relabel(_relabel(edges, "a", label_stack[-1]), "b", label_stack[-1])
    labels = label_stack.pop() if label_stack else edges.toDF("node", "component")
    while label_stack:
        labels = materialize(_relabel(label_stack.pop(), "component", labels))
    return labels


def aggregate_over_components(
    nodes: DataFrame, node_col: str, edges: DataFrame, *aggregates: Column
) -> DataFrame:
    """Aggregate over each connected component of the edges ``a``-``b`` and join the results to its nodes.

    Node IDs must be distinct strings or bigints. An isolated node forms its own component.
    """
    joined = nodes.join(
        find_connected_components(edges)
        .withColumnRenamed("node", node_col)
        .hint("merge"),
        node_col,
        "left",
    )
    labelled_nodes = materialize(
        joined.withColumn("component", coalesce("component", node_col))
    )
    component_stats = labelled_nodes.groupBy("component").agg(*aggregates)
    return join_lookup(
        labelled_nodes, component_stats.hint("merge"), ["component"]
    ).drop("component")
