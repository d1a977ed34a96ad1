"""Connect nodes that share at least two tokens, without comparing every pair that shares one.

Two nodes and two shared tokens form a 4-cycle in the bipartite graph. Following Chiba and Nishizeki
("Arboricity and Subgraph Listing Algorithms", 1985), each cycle is enumerated only from its
highest-degree vertex, along two-hop paths through lower-degree vertices. The cost of an incidence is
therefore the smaller of its two degrees: a token that all nodes have, or a node that has all tokens,
starts paths but is never their middle vertex, so its neighbours are not paired with each other.

This is still expensive in dense graphs, where many nodes share many tokens. There, however, nearly every
node shares two tokens with one of a few hubs, which a linear pass finds. The cycle search then runs only
on incidences that could link the resulting groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthwatt.operators.components import connected_components, edges_within_groups
from hearthwatt.operators.skew import join_dimension, with_group_aggregates
from hearthwatt.sources.scratch import materialize_table

# A middle vertex with more neighbours than this is salted across several tasks.
NEIGHBOURS_PER_LANE = 512
# Above this many paths per incidence, it is cheaper to group nodes by hub first.
DENSE_PATHS_PER_INCIDENCE = 16


def build_shared_token_edges(incidences: DataFrame) -> DataFrame:
    """Build edges ``(node, peer)`` with the same connectivity as linking every pair that shares two tokens.

    ``incidences`` must have distinct rows with two string columns, ``node`` and ``token``.
    """
    shared_incidences = _with_degrees(incidences)
    (paths_per_incidence,) = shared_incidences.agg(
        F.avg(F.least("node_degree", "token_degree"))
    ).first()
    if (paths_per_incidence or 0) <= DENSE_PATHS_PER_INCIDENCE:
        return _build_cycle_edges(shared_incidences)

    groups = connected_components(
        _build_hub_edges(shared_incidences)
    ).withColumnRenamed("component", "peer")
    group_edges = materialize_table(
        groups.select("node", "peer").filter("node <> peer")
    )
    with_group = join_dimension(
        shared_incidences.select("node", "token"),
        group_edges,
        ["node"],
        spread_by=["token"],
    )
    cross_group = _filter_cross_group_incidences(
        materialize_table(
            with_group.select(
                "node", "token", F.coalesce("peer", "node").alias("group")
            )
        )
    )
    return group_edges.unionByName(_build_cycle_edges(_with_degrees(cross_group)))


def _filter_cross_group_incidences(incidences: DataFrame) -> DataFrame:
    """Return the incidences that could link nodes in different groups.

    Such groups share two tokens when each is contracted to a single node, which leaves a small graph to search.
    A token is kept only if it occurs in several groups within one component of the contracted graph.
    """
    contracted = incidences.select(F.col("group").alias("node"), "token").distinct()
    group_components = connected_components(
        _build_cycle_edges(_with_degrees(contracted))
    )
    group_components = materialize_table(
        group_components.select(F.col("node").alias("group"), "component")
    )
    candidates = join_dimension(
        incidences, group_components, ["group"], "inner", spread_by=["node", "token"]
    )
    is_cross_group = (F.min("group") < F.max("group")).alias("is_between")
    flagged = with_group_aggregates(
        candidates, ["component", "token"], is_cross_group, spread_by=["node"]
    )
    return materialize_table(flagged.filter("is_between").select("node", "token"))


def _with_degrees(incidences: DataFrame) -> DataFrame:
    """Add token and node degrees, dropping degree-one tokens and then degree-one nodes."""
    for side, other_side in (("token", "node"), ("node", "token")):
        degree_col = f"{side}_degree"
        with_degree = with_group_aggregates(
            incidences, [side], F.count("*").alias(degree_col), spread_by=[other_side]
        )
        incidences = with_degree.filter(F.col(degree_col) > 1)
    return materialize_table(incidences)


def _find_repeated_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.groupBy("node", "peer").count().filter(F.col("count") > 1).drop("count")
    )


def _build_hub_edges(incidences: DataFrame) -> DataFrame:
    """Link each node to any hub of at least two of its tokens. A token's hub is its highest-degree node."""
    hub = F.max(F.struct("node_degree", "node"))["node"].alias("peer")
    return _find_repeated_edges(
        with_group_aggregates(incidences, ["token"], hub, spread_by=["node"])
    )


def _build_cycle_edges(incidences: DataFrame) -> DataFrame:
    node, token = (
        F.struct(
            F.col(f"{side}_degree").alias("degree"),
            F.lit(side).alias("side"),
            F.col(side).alias("name"),
        )
        for side in ("node", "token")
    )
    hops = incidences.select(
        F.stack(F.lit(2), node, token, token, node).alias("middle", "end")
    )
    num_salts = F.ceil(F.col("middle.degree") / NEIGHBOURS_PER_LANE)
    first_hops = hops.filter(F.col("end") > F.col("middle")).select(
        F.col("end").alias("start"),
        "middle",
        F.pmod(F.hash("end"), num_salts).alias("lane"),
    )
    second_hops = hops.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    paths = (
        first_hops.join(second_hops, ["middle", "lane"])
        .filter(F.col("end") < F.col("start"))
        .selectExpr(
            "start.side", "start.name start", "middle.name middle", "end.name end"
        )
    )
    endpoint_edges = _find_repeated_edges(
        paths.filter(F.col("side") == "node").selectExpr("start node", "end peer")
    )
    midpoint_edges = edges_within_groups(
        paths.filter(F.col("side") == "token"), ["start", "end"], "middle"
    )
    return endpoint_edges.unionByName(midpoint_edges)
