import math

import numpy as np
import pytest

from hearthwatt.llm.embedding_dedup import (
    CollisionSearchConfig,
    _iter_candidate_pairs,
    link_embeddings,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    find_connected_components,
    with_conflicting_columns,
)
from tests.support.compare import to_sorted_rows
from tests.support.tables import create_df_from_tuples


def table(spark, rows):
    return create_df_from_tuples(
        spark, "vec_id long, embedding array<double>, label int", rows
    )


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(rng, vectors, cosine):
    """Return random unit vectors with exactly the given cosine similarity to the input unit vectors."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = unit(noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("bucket_rows", [4_096, 12])
@pytest.mark.usefixtures("as_if_large")
def test_matches_brute_force_with_dense_clusters_chains_and_duplicates(
    spark, bucket_rows
):
    rng = np.random.default_rng(0)
    base = unit(rng.standard_normal((40, 16)))
    chain = [base[:1]]
    for _ in range(8):
        chain.append(rotate_to_cosine(rng, chain[-1], 0.985))
    cluster = rotate_to_cosine(rng, base[[1] * 70], 0.99)
    above_threshold = 7 * rotate_to_cosine(rng, base, 0.9801)
    below_threshold = rotate_to_cosine(rng, base, 0.9799)
    vectors = np.vstack(
        [base, above_threshold, below_threshold, *chain, cluster, cluster[[0] * 30]]
    )
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    ids = rng.permutation(len(vectors))
    adjacency = (
        (unit(vectors) @ unit(vectors).T >= 0.98)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    component_ids = find_connected_components(ids, ids[np.argwhere(adjacency)])
    expected = sorted(
        (vec_id, degree, component_ids[vec_id], component_ids[vec_id] == vec_id)
        for vec_id, degree in zip(ids, adjacency.sum(axis=1))
    )

    embeddings_df = table(spark, zip(ids.tolist(), vectors.tolist(), labels.tolist()))
    result_df = link_embeddings(
        embeddings_df,
        ["label"],
        CollisionSearchConfig(recall=0.99999, bucket_rows=bucket_rows),
    )
    assert (
        to_sorted_rows(result_df.select("vec_id", "n_links", "component_id", "kept"))
        == expected
    )


def test_collision_counting_meets_recall_target_and_prunes_most_pairs():
    rng = np.random.default_rng(1)
    base = unit(rng.standard_normal((1_000, 64)))
    unit_vectors = np.vstack([base, rotate_to_cosine(rng, base, 0.98)])
    candidate_pairs = set()
    for query_indices, other_indices, mask in _iter_candidate_pairs(
        unit_vectors, None, CollisionSearchConfig(recall=0.9)
    ):
        candidate_pairs.update(
            (query_indices[i], other_indices[j]) for i, j in np.argwhere(mask)
        )
    threshold_pairs = {(1_000 + i, i) for i in range(1_000)}
    assert 950 <= len(candidate_pairs & threshold_pairs) < 1_000
    assert len(candidate_pairs - threshold_pairs) < 10


def test_handles_edge_case_vectors_ids_and_labels(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2, 10)
    ]
    rows += [(1, [1.0, 0.0], None), (2, [1.0, 0.0], None), (3, [1.0, 0.0, 0.0], 1)]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (None, [1e300, 0.0], 1),
        (4, [1e-300, 0.0], 1),
        (4, [1e-300, 0.0], 1),
        (5, [2.0, 0.1], 1),
    ]
    result_df = link_embeddings(with_conflicting_columns(table(spark, rows)), ["label"])
    assert to_sorted_rows(
        result_df.select("vec_id", "n_links", "component_id", "kept")
    ) == [
        (None, 3, 4, False),
        *sorted([*singletons, (4, 3, 4, True), (4, 3, 4, True), (5, 3, 4, False)]),
    ]
    assert_conflicting_columns_preserved(result_df)
