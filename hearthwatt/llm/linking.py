"""Shared helpers for near-duplicate detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthwatt.operators.components import connected_components
from hearthwatt.operators.skew import with_group_aggregates


def with_component_min(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``lowest``, the minimum ``first`` in each ``node``'s connected component. Isolated nodes use their own."""
    components = connected_components(edges).select("node", "component")
    labelled = nodes.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    return with_group_aggregates(
        labelled, ["component"], F.min("first").alias("lowest"), spread_by=["node"]
    )


def replicate_to_tile_pairs(df: DataFrame, partner_tiles: Column) -> DataFrame:
    """Replicate each row per tile in ``partner_tiles``, adding ``cell``, the id of the unordered tile pair.

    Groups too large for one task are split into tiles, and each task searches two tiles at a time.
    """
    paired = df.withColumn("partner", F.explode(partner_tiles))
    pair_id = F.shiftleft(F.least("tile", "partner").cast("long"), 32) + F.greatest(
        "tile", "partner"
    )
    return paired.withColumn("cell", pair_id)
