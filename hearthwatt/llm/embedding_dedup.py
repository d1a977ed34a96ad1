"""Near-duplicate detection for embeddings, using collision counting on one-dimensional random projections.

Based on Huang et al., "Query-Aware Locality-Sensitive Hashing for Approximate Nearest Neighbor Search", 2015.
Unit vectors are projected onto random directions and sorted along each. A vector collides with a query on
a projection if it falls in a window centred on the query. Cosine similarity is only checked for pairs that
reach a minimum collision count, which is derived from the target recall.

A group too large for one task is first bucketed by the signs of additional projections, over several
hashing rounds. Buckets that are still too large are split into tiles and searched one tile pair at a time.
Neither buckets nor candidate lists are truncated.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthwatt.llm.linking import replicate_to_tile_pairs, with_component_min
from hearthwatt.llm.rows import folded, unnest_rows
from hearthwatt.llm.workspace import Workspace, settled
from hearthwatt.operators.components import merge_component_roots
from hearthwatt.operators.skew import join_dimension, with_group_aggregates

# Window half-width, in standard deviations of the projected distance of a pair at the similarity threshold.
_WINDOW_DEVIATIONS = 2.0
_ROUNDING_MARGIN = 1e-9
_QUERIES_PER_STEP = 128


@dataclass(frozen=True)
class CollisionSearchConfig:
    """LSH search settings and the parameters derived from them."""

    min_cosine: float = 0.98
    # Probability of finding a pair exactly at ``min_cosine``. Recall is higher for more similar pairs.
    recall: float = 0.999
    projections: int = 32
    # Target number of vectors per bucket. A tile holds up to twice as many.
    bucket_rows: int = 4_096
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.min_cosine < 1 and 0 < self.recall < 1):
            raise ValueError("The cosine and the recall must lie between 0 and 1.")
        if not (0 < self.projections < 256 and self.bucket_rows > 0):
            raise ValueError(
                "Use 1 to 255 projections, and buckets of at least one row."
            )

    @property
    def miss_chance(self) -> float:
        """False negative rate allowed in each of the two randomised stages: bucketing and collision counting."""
        return (1 - self.recall) / 2

    @property
    def half_window(self) -> float:
        """Half-width of the collision window.

        The difference between the Gaussian projections of two unit vectors is normally distributed, with a
        standard deviation equal to their Euclidean distance.
        """
        return (
            _WINDOW_DEVIATIONS * math.sqrt(2 - 2 * self.min_cosine) + _ROUNDING_MARGIN
        )

    @property
    def least_collisions(self) -> int:
        """Highest collision threshold that misses a pair at ``min_cosine`` with probability at most ``miss_chance``."""
        p = math.erf(_WINDOW_DEVIATIONS / math.sqrt(2))
        n = self.projections
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= self.miss_chance for cdf in accumulate(binomial_pmf))

    def deals(self, bits: int) -> int:
        """Return the number of hashing rounds needed when each uses ``bits`` sign bits.

        A pair at ``min_cosine`` then shares a bucket in some round with probability at least ``1 - miss_chance``.
        """
        same_bucket_prob = (1 - math.acos(self.min_cosine) / math.pi) ** bits
        return (
            math.ceil(math.log(self.miss_chance) / math.log(1 - same_bucket_prob))
            if bits
            else 1
        )


def link_embeddings(
    vectors: DataFrame,
    group_cols: Sequence[str] = (),
    config: CollisionSearchConfig = CollisionSearchConfig(),
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity is at least ``min_cosine``.

    Candidates are verified in double precision, so there are no false positives. Only rows with equal,
    non-null ``group_cols`` are compared. Adds ``n_links`` (number of other rows linked directly),
    ``component_id`` (minimum ``vec_id`` in the row's connected component) and ``kept`` (whether the row has
    that id). Links are counted inside tasks and are never materialised as rows.

    Null, empty and zero vectors, and those with a null or non-finite element, are never linked. Vectors of
    different dimensions are not compared. Each row counts separately, so duplicate rows link to each other;
    exact duplicates are collapsed before the search. Null ids sort last.
    """
    embedding = F.col("embedding").cast("array<double>")
    is_valid = F.forall(embedding, lambda x: F.abs(x) < math.inf) & F.exists(
        embedding, lambda x: x != 0
    )
    for name in group_cols:
        is_valid &= F.col(name).isNotNull()
    group_key = F.to_json(F.struct(F.size(embedding), *group_cols))
    digest = F.concat_ws(
        "-",
        *(
            F.hex(F.xxhash64(F.lit(salt), group_key, embedding))
            for salt in ("low", "high")
        ),
    )
    nested = folded(
        vectors,
        usable=F.coalesce(is_valid, F.lit(False)),
        group=group_key,
        digest=digest,
    )

    with Workspace(vectors.sparkSession) as workspace:
        nodes = workspace.settled(
            nested.filter("usable")
            .groupBy("digest", "group")
            .agg(
                F.min("row.vec_id").alias("first"),
                F.count("*").alias("copies"),
                F.any_value("row.embedding").alias("embedding"),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        edges = workspace.settled(_find_links(workspace, nodes, config))
        components = with_component_min(
            nodes.drop("embedding"), edges.select("node", "peer")
        )
        with_counts = components.join(
            edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
        clusters = settled(
            with_counts.select(
                "digest", "lowest", n_links.alias("links"), F.lit(True).alias("usable")
            )
        )

    component_id = F.coalesce("lowest", "row.vec_id").cast("long")
    return unnest_rows(
        join_dimension(
            nested, clusters, ["digest", "usable"], spread_by=["row.vec_id"]
        ),
        n_links=F.coalesce("links", F.lit(0)),
        component_id=component_id,
        kept=component_id.eqNullSafe(F.col("row.vec_id")),
    )


def _find_links(
    workspace: Workspace, nodes: DataFrame, config: CollisionSearchConfig
) -> DataFrame:
    """Return rows of ``node``, a ``peer`` in the same component, and a partial count of the node's ``links``."""

    def bucket_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            bucketed_batch
            for batch in batches
            for bucketed_batch in _assign_buckets(batch, config)
        )

    def search_tile_pair(tile_pair: pa.Table) -> pa.Table:
        return _link_tile_pair(tile_pair, config)

    def count_tiles(rows_per_tile: int) -> Column:
        return F.ceil(F.count("*") / rows_per_tile)

    bits = F.ceil(F.log2(count_tiles(config.bucket_rows)))
    group_bits = workspace.settled(nodes.groupBy("group").agg(bits.alias("bits")))
    with_bits = join_dimension(
        nodes.select("node", "group", "embedding"),
        group_bits,
        ["group"],
        spread_by=["node"],
    )
    bucketed = workspace.settled(
        with_bits.mapInArrow(
            bucket_batches, "node long, group string, buckets array<long>"
        )
    )

    bucket_key = ["group", "deal", "bucket"]
    members = bucketed.select(
        "node", "group", F.posexplode("buckets").alias("deal", "bucket")
    )
    n_tiles = count_tiles(2 * config.bucket_rows).alias("tiles")
    tiled = with_group_aggregates(members, bucket_key, n_tiles, spread_by=["node"])
    tiled = tiled.withColumn("tile", F.pmod(F.xxhash64("node"), "tiles"))
    tile_pairs = replicate_to_tile_pairs(
        tiled, F.sequence(F.lit(0), F.col("tiles") - 1)
    )
    node_data = nodes.select("node", "copies", "embedding").join(
        bucketed.drop("group"), "node"
    )
    by_tile_pair = tile_pairs.join(node_data, "node").groupBy(*bucket_key, "cell")
    return by_tile_pair.applyInArrow(
        search_tile_pair, "node long, peer long, links long"
    )


def _to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Stack equal-length vectors, scaling each by a power of two to avoid overflow or underflow when squaring."""
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _random_projections(
    config: CollisionSearchConfig, stream_id: int, dimensions: int, count: int
) -> np.ndarray:
    return np.random.default_rng([config.seed, stream_id]).standard_normal(
        (dimensions, count)
    )


def _assign_buckets(
    batch: pa.RecordBatch, config: CollisionSearchConfig
) -> Iterator[pa.RecordBatch]:
    """Assign each vector one bucket per hashing round of its group."""
    shapes = np.column_stack([batch["embedding"].value_lengths(), batch["bits"]])
    for dimensions, bits in np.unique(shapes, axis=0).tolist():
        subset = batch.filter((shapes == (dimensions, bits)).all(axis=1))
        n_rounds = config.deals(bits)
        signs = (
            _to_scaled_matrix(subset["embedding"])
            @ _random_projections(config, 0, dimensions, n_rounds * bits)
            > 0
        )
        buckets = signs.reshape(len(subset) * n_rounds, bits) @ (1 << np.arange(bits))
        offsets = np.arange(0, len(buckets) + 1, n_rounds, dtype=np.int32)
        yield subset.select(["node", "group"]).append_column(
            "buckets", pa.ListArray.from_arrays(offsets, buckets)
        )


def _link_tile_pair(rows: pa.Table, config: CollisionSearchConfig) -> pa.Table:
    """Find links within one tile or between two. A pair is counted only in the first round where it shares a bucket."""
    rows = rows.sort_by("tile").combine_chunks().to_batches()[0]
    vectors = _to_scaled_matrix(rows["embedding"])
    copies = rows["copies"].to_numpy()
    tiles = rows["tile"].to_numpy()
    norms = np.sqrt(np.square(vectors).sum(axis=1))
    previous_buckets = (
        rows["buckets"]
        .flatten()
        .to_numpy()
        .reshape(len(rows), -1)
        .T[: rows["deal"][0].as_py()]
    )
    is_single_tile = rows["tile"][0] == rows["partner"][0]
    second_tile_start = (
        None if is_single_tile else int(np.searchsorted(tiles, tiles[0], "right"))
    )

    roots = np.arange(len(rows))
    n_links = np.zeros(len(rows), np.int64)
    for queries, candidates, is_candidate in _iter_candidate_pairs(
        vectors / norms[:, None], second_tile_start, config
    ):
        for buckets in previous_buckets:
            is_candidate &= buckets[queries, None] != buckets[candidates]
        cosines = (
            vectors[queries]
            @ vectors[candidates].T
            / np.outer(norms[queries], norms[candidates])
        )
        is_match = is_candidate & (cosines >= config.min_cosine)
        n_links[queries] += is_match @ copies[candidates]
        n_links[candidates] += copies[queries] @ is_match
        query_idx, candidate_idx = np.nonzero(
            is_match & (roots[queries, None] != roots[candidates])
        )
        roots = merge_component_roots(
            roots, queries[query_idx], candidates[candidate_idx]
        )
    return pa.table(
        {"node": rows["node"], "peer": rows["node"].take(roots), "links": n_links}
    ).filter(n_links > 0)


def _iter_candidate_pairs(
    unit_vectors: np.ndarray,
    second_tile_start: int | None,
    config: CollisionSearchConfig,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of query indices, earlier candidate indices, and a mask of the pairs with enough collisions."""
    rank_dtype = np.min_scalar_type(len(unit_vectors))
    windows = []
    for projection in (
        unit_vectors
        @ _random_projections(config, 1, unit_vectors.shape[1], config.projections)
    ).T:
        order = np.argsort(projection)
        values = projection[order]
        window = np.empty((3, len(unit_vectors)), rank_dtype)
        first = values.searchsorted(values - config.half_window)
        stop = values.searchsorted(values + config.half_window)
        window[:, order] = np.arange(len(unit_vectors)), first, stop - first
        windows.append(window)

    min_collisions = config.least_collisions
    for start in range(second_tile_start or 0, len(unit_vectors), _QUERIES_PER_STEP):
        stop = min(start + _QUERIES_PER_STEP, len(unit_vectors))
        collisions = np.zeros((stop - start, second_tile_start or stop), np.uint8)
        for ranks, window_starts, widths in windows:
            # Unsigned subtraction wraps around for ranks below the window start, so one comparison checks both bounds.
            in_window = (
                ranks[: collisions.shape[1]] - window_starts[start:stop, None]
                < widths[start:stop, None]
            )
            collisions += in_window.view(np.uint8)
        is_candidate = np.tril(collisions >= min_collisions, start - 1)
        queries = np.flatnonzero(is_candidate.any(axis=1))
        candidates = np.flatnonzero(is_candidate.any(axis=0))
        if len(queries):
            yield start + queries, candidates, is_candidate[np.ix_(queries, candidates)]
