"""Exact Jaccard similarity join of documents on their word shingles, using T-occurrence search.

Each document is represented by its set of ``shingle_words``-word shingles, with A to Z lowercased. A shorter
text is a single shingle. A null text or one without words has no shingles and matches nothing. Two documents
are linked if their Jaccard similarity is at least ``threshold``. Shingles are compared by 64-bit hash.

Spark partitions the search into task-sized blocks without losing any matches:

1. Documents with too many unique shingles to match are filtered out, and identical sets are deduplicated.
2. Prefix filtering: a set that needs an overlap of T must share a shingle outside its T - 1 longest
   posting lists.
3. The remaining short lists are grouped into blocks by their minimum set id, so a set is shuffled to a few
   blocks rather than once per list. Large blocks are split into tiles.
4. Each task indexes one or two tiles and runs DivideSkip for every set in them.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthwatt.llm.divide_skip import SetIndex
from hearthwatt.llm.linking import replicate_to_tile_pairs, with_component_min
from hearthwatt.llm.rows import (
    DOCUMENT_KEY,
    select_document_texts,
    doc_id_from_key,
    with_document_key,
    unnest_rows,
)
from hearthwatt.llm.shingles import (
    find_isolated_documents,
    min_required_overlap,
    build_shingle_sets,
)
from hearthwatt.llm.workspace import Workspace, settled
from hearthwatt.operators.components import connected_components
from hearthwatt.operators.skew import (
    count_key_frequencies,
    join_dimension,
    with_group_aggregates,
)

TILE_SHINGLES = 500_000
# Maximum number of 16-byte keys to broadcast. Above this, the join shuffles the texts.
MAX_BROADCAST_KEYS = 1_000_000

# Fixed cost per set, in shingles, when sizing tiles. Bounds the number of tiny sets in a tile.
_SET_OVERHEAD = 128
_MAX_DENOMINATOR = 1_000_000


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the minimum ``doc_id`` in the document's connected component.

    Pairs that are already connected are skipped, so the cost of a near-duplicate cluster is linear in its
    size. Rows with the same id and text are treated as one document and get the same result. Different texts
    with the same id are separate documents. A cluster's id is null only if all of its document ids are null.
    """
    keyed = with_document_key(docs)
    clusters = _compute_clusters(keyed, shingle_words, threshold, tile_shingles)
    return unnest_rows(
        keyed.join(clusters, DOCUMENT_KEY),
        n_shingles=F.col("size"),
        component_id=doc_id_from_key("lowest.doc"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return the row with the smallest id in each :func:`cluster_near_duplicates` cluster, unchanged."""
    keyed = with_document_key(docs, one_row_each=True)
    clusters = _compute_clusters(keyed, shingle_words, threshold, tile_shingles)
    duplicate_keys = clusters.filter(F.struct(*DOCUMENT_KEY) != F.col("lowest")).select(
        DOCUMENT_KEY
    )
    return unnest_rows(
        keyed.join(_broadcast_if_small(duplicate_keys), DOCUMENT_KEY, "left_anti")
    )


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return similar pairs as ``doc_id``, ``similar_id`` and ``jaccard``, with ``similar_id <= doc_id``.

    Documents with identical shingle sets are represented by the first of them, and the rest are paired only
    with that representative. All pairs of distinct similar sets are returned, so the output can be quadratic
    in the size of a near-duplicate cluster.
    """
    with Workspace(docs.sparkSession) as workspace:
        jaccard_join = _JaccardJoin(
            workspace, with_document_key(docs), shingle_words, threshold, tile_shingles
        )
        nodes = jaccard_join.sets.select("node", "first", "size")
        peers = nodes.toDF("peer", "other", "other_size")
        jaccard = F.col("overlap") / (
            F.col("size") + F.col("other_size") - F.col("overlap")
        )
        links = (
            jaccard_join.all_links()
            .join(nodes, "node")
            .join(peers, "peer")
            .select("first", "other", jaccard)
        )
        exact_matches = jaccard_join.with_documents(
            jaccard_join.sets.select("digest", "first")
        ).filter("size > 0")
        pairs = links.union(
            exact_matches.select("first", F.struct(*DOCUMENT_KEY), F.lit(1.0))
        ).toDF("a", "b", "jaccard")
        return settled(
            pairs.filter("a <> b").select(
                doc_id_from_key(F.greatest("a.doc", "b.doc")).alias("doc_id"),
                doc_id_from_key(F.least("a.doc", "b.doc")).alias("similar_id"),
                "jaccard",
            )
        )


def _compute_clusters(
    keyed: DataFrame, shingle_words: int, threshold: float, tile_shingles: int
) -> DataFrame:
    """Return each document's key, its shingle set ``size``, and the minimum key in its cluster (``lowest``)."""
    with Workspace(keyed.sparkSession) as workspace:
        jaccard_join = _JaccardJoin(
            workspace, keyed, shingle_words, threshold, tile_shingles
        )
        components = with_component_min(
            jaccard_join.sets.select("node", "digest", "first"),
            jaccard_join.spanning_links(),
        )
        clustered_docs = jaccard_join.with_documents(
            components.select("digest", "lowest")
        )
        all_docs = clustered_docs.unionByName(
            jaccard_join.isolated, allowMissingColumns=True
        )
        min_key = F.coalesce("lowest", F.struct(*DOCUMENT_KEY))
        return settled(all_docs.select(*DOCUMENT_KEY, "size", min_key.alias("lowest")))


class _JaccardJoin:
    """Intermediate DataFrames for one similarity join.

    ``sets`` has one row per distinct shingle set, with a ``node`` id and the key of its ``first`` document.
    """

    def __init__(
        self,
        workspace: Workspace,
        keyed: DataFrame,
        shingle_words: int,
        threshold: float,
        tile_shingles: int,
    ) -> None:
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be above 0 and at most 1."
            )
        self._work = workspace
        self._tile_shingles = tile_shingles
        self._threshold = Fraction(threshold).limit_denominator(_MAX_DENOMINATOR)
        texts = select_document_texts(keyed)
        self.isolated = workspace.settled(
            find_isolated_documents(texts, shingle_words, self._threshold)
        )
        candidate_keys = workspace.settled(
            texts.select(DOCUMENT_KEY)
            .distinct()
            .join(self.isolated, DOCUMENT_KEY, "left_anti")
        )
        candidate_texts = texts.join(
            _broadcast_if_small(candidate_keys), DOCUMENT_KEY, "left_semi"
        )
        self._documents = workspace.settled(
            build_shingle_sets(candidate_texts, shingle_words)
        )
        self.sets = workspace.settled(
            self._documents.filter("size > 0")
            .groupBy("digest", "size")
            .agg(
                F.min(F.struct(*DOCUMENT_KEY)).alias("first"),
                F.any_value("shingles").alias("shingles"),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        self._members = workspace.settled(self._blocks())

    def with_documents(self, by_digest: DataFrame) -> DataFrame:
        """Join the per-set columns of ``by_digest`` to the key and ``size`` of each non-isolated document."""
        documents = self._documents.select(*DOCUMENT_KEY, "size", "digest").distinct()
        return join_dimension(
            documents, self._work.settled(by_digest), ["digest"], spread_by=DOCUMENT_KEY
        )

    def all_links(self) -> DataFrame:
        """Return each pair of similar sets once, as ``node``, ``peer`` and ``overlap``."""
        tiled = self._members.withColumns(
            {"tile": _assign_tile("tiles"), "class": F.col("node")}
        )
        return self._links(
            replicate_to_tile_pairs(tiled, F.sequence(F.lit(0), F.col("tiles") - 1)),
            spanning=False,
        ).distinct()

    def spanning_links(self) -> DataFrame:
        """Return a subset of links with the same connected components as :meth:`all_links`.

        The first pass compares only adjacent tiles, which is enough to connect a dense near-duplicate cluster.
        The second compares sets outside a block's largest cluster with the whole block, so no connection is missed.
        """
        tile, n_tiles = F.col("tile"), F.col("tiles")
        adjacent_tiles = F.filter(
            F.array(tile - 1, tile + 1), lambda other: other.between(0, n_tiles - 1)
        )
        tiled = self._members.withColumns(
            {"tile": _assign_tile("tiles"), "class": F.col("node")}
        )
        adjacent_pairs = replicate_to_tile_pairs(
            tiled, F.when(n_tiles == 1, F.array(tile)).otherwise(adjacent_tiles)
        )
        links = self._work.settled(self._links(adjacent_pairs, spanning=True))
        pending = self._members.filter(n_tiles > 2)
        if pending.isEmpty():
            return links

        clustered = self._work.settled(
            pending.join(
                connected_components(links).select("node", "component"), "node", "left"
            ).select(
                "block",
                "node",
                "size",
                "tiles",
                F.coalesce("component", "node").alias("class"),
            )
        )
        cluster_sizes = clustered.groupBy("block", "class").count()
        largest = cluster_sizes.groupBy("block").agg(
            F.max_by("class", F.struct("count", "class")).alias("largest")
        )
        with_largest = join_dimension(
            clustered, self._work.settled(largest), ["block"], spread_by=["node"]
        )
        is_outside = F.col("class") != F.col("largest")
        n_outer_tiles = F.col("outer")
        with_counts = with_group_aggregates(
            with_largest,
            ["block"],
            self._tiles(is_outside).alias("outer"),
            spread_by=["node"],
        )
        retiled = with_counts.filter(n_outer_tiles > 0).withColumn(
            "tile",
            F.when(is_outside, _assign_tile("outer")).otherwise(
                n_outer_tiles + _assign_tile("tiles")
            ),
        )
        partner_tiles = F.sequence(
            F.lit(0),
            F.when(is_outside, n_outer_tiles + n_tiles).otherwise(n_outer_tiles) - 1,
        )
        return links.union(
            self._work.settled(
                self._links(
                    replicate_to_tile_pairs(retiled, partner_tiles), spanning=True
                )
            )
        )

    def _blocks(self) -> DataFrame:
        """Assign sets to blocks so that any two similar sets share at least one block.

        Returns rows of ``block``, ``node``, ``size`` and the block's tile count (``tiles``).
        """
        postings = self.sets.select(
            "node", "size", F.explode("shingles").alias("shingle")
        )
        frequencies = count_key_frequencies(postings, ["shingle"])
        shared_frequencies = self._work.settled(frequencies.filter(frequencies[1] > 1))
        list_lengths = shared_frequencies.toDF("shingle", "count")
        rarest_first = F.sort_array(F.collect_list(F.struct("count", "shingle")))[
            "shingle"
        ]
        prefix_length = (
            F.size("lists") - min_required_overlap(F.col("size"), self._threshold) + 1
        )
        prefix_postings = self._work.settled(
            join_dimension(
                postings,
                list_lengths,
                ["shingle"],
                "inner",
                spread_by=["node"],
                traffic=shared_frequencies,
            )
            .repartition("node")
            .groupBy("node", "size")
            .agg(rarest_first.alias("lists"))
            .filter(prefix_length > 0)
            .select(
                "node",
                "size",
                F.explode(F.slice("lists", 1, prefix_length.cast("int"))).alias(
                    "shingle"
                ),
            )
        )
        list_stats = prefix_postings.groupBy("shingle").agg(
            F.min("node").alias("block"), F.count("*").alias("count")
        )
        blocks = self._work.settled(list_stats.filter("count > 1").drop("count"))
        assignments = join_dimension(
            prefix_postings, blocks, ["shingle"], "inner", spread_by=["node"]
        )
        members = self._work.settled(assignments.drop("shingle").distinct())
        return with_group_aggregates(
            members,
            ["block"],
            self._tiles(F.lit(True)).alias("tiles"),
            spread_by=["node"],
        )

    def _tiles(self, condition: Column) -> Column:
        """Return an aggregate expression for the number of tiles needed by the sets matching ``condition``."""
        weight = F.sum(F.when(condition, F.col("size") + _SET_OVERHEAD))
        return F.least(F.ceil(weight / self._tile_shingles), F.count_if(condition))

    def _links(self, tile_pairs: DataFrame, spanning: bool) -> DataFrame:
        threshold = self._threshold

        def search_tile_pair(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by([("size", "ascending"), ("node", "ascending")])
            shingles = rows["shingles"].combine_chunks().flatten().to_numpy()
            index = SetIndex(shingles, rows["size"].to_numpy(), threshold)
            links = (
                index.spanning_links(rows["class"].to_numpy())
                if spanning
                else index.all_links()
            )
            query, match, overlap = (
                np.array(list(links), np.int64).reshape(-1, 3).T.copy()
            )
            return pa.table(
                {
                    "node": rows["node"].take(query),
                    "peer": rows["node"].take(match),
                    "overlap": overlap,
                }
            )

        shingle_sets = self.sets.select("node", "size", "shingles")
        with_shingles = tile_pairs.select("block", "cell", "node", "class").join(
            shingle_sets, "node"
        )
        return with_shingles.groupBy("block", "cell").applyInArrow(
            search_tile_pair, "node long, peer long, overlap long"
        )


def _broadcast_if_small(keys: DataFrame) -> DataFrame:
    return F.broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def _assign_tile(tile_count_col: str) -> Column:
    return F.pmod(F.xxhash64("block", "node"), F.col(tile_count_col))
