"""Build document shingle sets and find documents that share too few shingles to have a near-duplicate."""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthwatt.llm.arrays import (
    mix64,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    sort_with_indices,
    rebatch_by_text_size,
    window_hashes,
)
from hearthwatt.llm.parcels import Batches, BucketShuffle
from hearthwatt.llm.rows import DOCUMENT_KEY
from hearthwatt.llm.words import split_words, window_counts

# Approximate amount of input text whose shingles are counted in one task.
TEXT_BYTES_PER_BUCKET = 16 * 2**20


def min_required_overlap(size: Column, threshold: Fraction) -> Column:
    """Return the minimum overlap a set of this size needs with another set to reach the similarity threshold."""
    numerator, denominator = threshold.as_integer_ratio()
    return F.call_function(
        "div", size * numerator + (denominator - 1), F.lit(denominator)
    )


def build_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return each document's key, sorted ``shingles`` as 64-bit hashes, set ``size`` and set ``digest``."""

    def shingle_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            shingles, offsets = _hash_shingles(batch["text"], shingle_words)
            digests = [
                xxhash.xxh3_128_digest(shingles[start:stop])
                for start, stop in pairwise(offsets.tolist())
            ]
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in DOCUMENT_KEY},
                    "size": np.diff(offsets),
                    "digest": pa.array(digests, pa.binary()),
                    "shingles": pa.ListArray.from_arrays(
                        offsets.astype(np.int32), shingles.view(np.int64)
                    ),
                }
            )

    return texts.mapInArrow(
        shingle_batches,
        "doc long, variant long, size long, digest binary, shingles array<long>",
    )


def find_isolated_documents(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return the key and ``size`` of documents that share too few shingles with the rest of the corpus to match.

    This is the first step of a T-occurrence search: if fewer than T posting lists contain another
    document, there is nothing to merge. It prunes most documents at a cost of four bytes per shingle.
    Truncated hashes can only overcount shared shingles, so no document is pruned incorrectly.
    """
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    required_buckets = text_bytes // TEXT_BYTES_PER_BUCKET + 1
    doc_schema = "doc long, variant long, size long"
    shingle_shuffle = BucketShuffle(
        texts.sparkSession, f"{doc_schema}, keys array<int>", required_buckets
    )
    doc_shuffle = BucketShuffle(
        texts.sparkSession, f"{doc_schema}, unshared long", required_buckets
    )

    def emit_postings(batches: Batches) -> Batches:
        return (
            shingle_shuffle.rows(
                *_build_postings(batch, shingle_words, shingle_shuffle.buckets)
            )
            for batch in rebatch_by_text_size(batches)
        )

    def count_unshared(postings: Batches) -> Batches:
        unshared_counts = _count_unshared_shingles(pa.concat_batches(list(postings)))
        key_hashes = mix64(
            unshared_counts["doc"].to_numpy() ^ unshared_counts["variant"].to_numpy()
        )
        yield doc_shuffle.rows(
            unshared_counts, key_hashes % np.uint64(doc_shuffle.buckets)
        )

    def sum_counts(partial_counts: Batches) -> Batches:
        grouped = pa.Table.from_batches(partial_counts).group_by(
            [*DOCUMENT_KEY, "size"], use_threads=False
        )
        yield from grouped.aggregate([("unshared", "sum")]).to_batches()

    counts_df = shingle_shuffle.deliver(
        texts.mapInArrow(emit_postings, shingle_shuffle.row_columns),
        count_unshared,
        doc_shuffle.row_columns,
    )
    totals_df = doc_shuffle.deliver(
        counts_df, sum_counts, f"{doc_schema}, unshared_sum long"
    )
    n_shared = F.col("size") - F.col("unshared_sum")
    return totals_df.filter(
        n_shared < min_required_overlap(F.col("size"), threshold)
    ).drop("unshared_sum")


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, along with per-text offsets."""
    words = split_words(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    n_words = np.diff(words.rows)
    hashes_by_start = np.concatenate(
        [window_hashes(word_hashes, shingle_words), np.zeros(shingle_words, np.uint64)]
    )
    for length in np.unique(
        n_words[(n_words > 0) & (n_words < shingle_words)]
    ).tolist():
        starts = words.rows[:-1][n_words == length]
        hashes_by_start[starts] = window_hashes(
            word_hashes[np.add.outer(starts, np.arange(length)).ravel()], length
        )[::length]

    n_shingles = np.maximum(window_counts(words.rows, shingle_words), n_words > 0)
    shingles = hashes_by_start[concat_ranges(words.rows[:-1], n_shingles)]
    offsets = sizes_to_offsets(n_shingles)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], offsets - np.flatnonzero(~is_first).searchsorted(
        offsets
    )


def _build_postings(
    batch: pa.RecordBatch, shingle_words: int, n_buckets: int
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return shingle postings grouped by bucket and document, along with each record's bucket id.

    A shingle that occurs in several documents of the batch is emitted once, under a sentinel with size 0.
    """
    shingles, offsets = _hash_shingles(batch["text"], shingle_words)
    order = np.argsort(shingles)
    run_bounds = run_offsets(shingles[order])
    first_indices = order[run_bounds[:-1]]
    sentinel = len(batch)
    doc_indices = np.where(
        np.diff(run_bounds) == 1,
        parent_indices(np.diff(offsets))[first_indices],
        sentinel,
    )
    group_keys = (shingles[first_indices] >> np.uint64(32)).view(
        np.int64
    ) % n_buckets * (sentinel + 1) + doc_indices
    order = np.argsort(group_keys)
    run_bounds = run_offsets(group_keys[order])
    bucket_ids, group_doc_indices = np.divmod(
        group_keys[order[run_bounds[:-1]]], sentinel + 1
    )
    postings = {
        **{name: np.append(batch[name], 0)[group_doc_indices] for name in DOCUMENT_KEY},
        "size": np.append(np.diff(offsets), 0)[group_doc_indices],
        "keys": pa.ListArray.from_arrays(
            run_bounds.astype(np.int32), shingles[first_indices[order]].astype(np.int32)
        ),
    }
    return pa.record_batch(postings), bucket_ids


def _count_unshared_shingles(postings: pa.RecordBatch) -> pa.RecordBatch:
    """Count the shingles unique to each document within one bucket."""
    keys, order = sort_with_indices(
        postings["keys"].flatten().to_numpy().view(np.uint32)
    )
    run_bounds = run_offsets(keys)
    is_unique = np.zeros(len(keys), bool)
    is_unique[order[run_bounds[:-1][np.diff(run_bounds) == 1]]] = True
    n_unshared = np.diff(
        sizes_to_offsets(is_unique)[postings["keys"].offsets.to_numpy()]
    )
    counts = postings.drop_columns("keys").append_column(
        "unshared", pa.array(n_unshared)
    )
    return counts.filter((n_unshared > 0) & (postings["size"].to_numpy() > 0))
