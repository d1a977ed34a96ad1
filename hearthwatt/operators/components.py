"""Connected components of a graph with string or integer node ids.

Alternating large-star and small-star (Kiveris et al., "Connected Components in MapReduce and Beyond",
2014) connects every node directly to the minimum node of its component. The edge count never grows
and the iteration count is logarithmic in the longest path. Before each iteration is materialized,
tasks also contract the components within their own partition, which avoids most iterations.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthwatt.operators.skew import with_group_aggregates
from hearthwatt.sources.scratch import materialize_table

# Number of Arrow batches a task contracts at a time: half a million edges by default.
_BATCHES_PER_COLLAPSE = 50


def edges_within_groups(
    members: DataFrame, group: Sequence[str], node: str
) -> DataFrame:
    """Connect each group with an edge from every other member to its minimum node, rather than all pairs."""
    with_min_node = with_group_aggregates(
        members, group, F.min(node).alias("peer"), spread_by=[node]
    )
    return with_min_node.select(F.col(node).alias("node"), "peer").filter(
        "node <> peer"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``(node, peer)``, return each linked node's ``component`` (minimum node id) and component ``size``."""
    links = materialize_table(_contract_local_components(_canonicalize_edges(edges)))
    while not _is_star_forest(links):
        links = materialize_table(
            _contract_local_components(
                _small_star(materialize_table(_large_star(links)))
            )
        )
    members = links.unionByName(
        links.select(F.col("peer").alias("node"), "peer").distinct()
    )
    with_size = with_group_aggregates(
        members, ["peer"], F.count("*").alias("size"), spread_by=["node"]
    )
    return with_size.select("node", F.col("peer").alias("component"), "size")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from the higher node to the lower, and deduplicate."""
    non_loops = edges.filter(F.col("node") != F.col("peer"))
    return non_loops.select(
        F.greatest("node", "peer").alias("node"), F.least("node", "peer").alias("peer")
    ).distinct()


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges,
        ["node"],
        F.min(F.least("node", "peer")).alias("lowest"),
        spread_by=["peer"],
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Reconnect each node's higher neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = links.union(links.select("peer", "node"))
    higher_neighbours = _with_min_neighbour(symmetric_edges).filter(
        F.col("peer") > F.col("node")
    )
    return higher_neighbours.select(
        F.col("peer").alias("node"), F.col("lowest").alias("peer")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Reconnect each node and its other lower neighbours to its minimum neighbour."""
    source_node = F.when(F.col("peer") == F.col("lowest"), F.col("node")).otherwise(
        F.col("peer")
    )
    return (
        _with_min_neighbour(links)
        .select(source_node.alias("node"), F.col("lowest").alias("peer"))
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with an edge to a lower node has degree one."""
    endpoints = links.select(F.posexplode(F.array("node", "peer")).alias("side", "end"))
    nodes = endpoints.groupBy("end").agg(
        (F.min("side") == 0).alias("points_down"), F.count("*").alias("links")
    )
    return nodes.filter("points_down AND links > 1").isEmpty()


def _contract_local_components(links: DataFrame) -> DataFrame:
    """Replace each component within a bounded chunk of edges with a star centred on its minimum node."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_COLLAPSE)):
            edges = pa.Table.from_batches(chunk)
            node_ids = (
                pa.chunked_array([*edges["node"].chunks, *edges["peer"].chunks])
                .unique()
                .sort()
            )
            node, peer = (
                pc.index_in(endpoints, value_set=node_ids).to_numpy()
                for endpoints in edges.columns
            )
            roots = merge_component_roots(np.arange(len(node_ids)), node, peer)
            leaves = np.flatnonzero(roots != np.arange(len(node_ids)))
            yield pa.record_batch(
                [node_ids.take(leaves), node_ids.take(roots[leaves])],
                names=["node", "peer"],
            )

    node_type = dict(links.dtypes)["node"]
    return links.select("node", "peer").mapInArrow(
        contract_partition, f"node {node_type}, peer {node_type}"
    )


def merge_component_roots(
    roots: np.ndarray, node: np.ndarray, peer: np.ndarray
) -> np.ndarray:
    """Return each index's root (its minimum connected index) after adding edges, using task-local union-find."""
    roots = roots.copy()
    while (roots[node] != roots[peer]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[node], roots[peer]),
            np.minimum(roots[node], roots[peer]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
