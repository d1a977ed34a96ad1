import numpy as np
import pytest
from pyspark.sql import functions as F

from hearthwatt.llm.quality_classifier import fit_quality_model, score_quality
from hearthwatt.llm.rule_ensemble import Condition, RuleEnsemble, fit_rule_ensemble
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import to_sorted_rows
from tests.support.tables import create_df_from_tuples


def create_labels_df(spark, rows):
    return create_df_from_tuples(spark, "doc_id long, quality int", rows)


def test_learns_conjunction_from_noisy_labels_and_compiles_to_column(spark):
    rng = np.random.default_rng(0)
    features = rng.random((4_000, 4))
    true_labels = (features[:, 0] > 0.4) & (features[:, 1] <= 0.7)
    noisy_labels = (true_labels ^ (rng.random(4_000) < 0.05)).astype(float)
    train_data = dict(zip("abcd", features[:3_000].T)), noisy_labels[:3_000]
    model, sparse_model = (
        fit_rule_ensemble(*train_data, trees=40, depth=3, penalty=penalty, seed=0)
        for penalty in (0.001, 0.02)
    )
    assert 0 < len(sparse_model.weights) < min(len(model.weights), 10)
    assert {
        condition.feature for rule in sparse_model.weights for condition in rule
    } == {"a", "b"}

    held_out_df = create_df_from_tuples(
        spark, "a double, b double, c double, d double", features[3_000:].tolist()
    )
    scores = np.array(
        held_out_df.select(
            model.probability({name: F.col(name) for name in "abcd"})
        ).collect()
    ).ravel()
    assert np.mean((scores > 0.5) == true_labels[3_000:]) > 0.98
    assert scores[true_labels[3_000:]].mean() == pytest.approx(0.95, abs=0.03)


def test_model_str_lists_rules():
    rule = (Condition("n_words", False, 19.5), Condition("digit_share", True, 0.25))
    assert (
        str(RuleEnsemble(1.0, {rule: -2.5}))
        == "+1.000 always\n-2.500 if n_words <= 19.5 and digit_share > 0.25"
    )


def test_unseen_corrupted_texts_score_low_and_all_edge_cases_are_scored(spark):
    # Corrupt every third text to create synthetic low-quality examples.
    texts = [
        generate_text(i, 40 + i).replace(" ", "$$ " if i % 3 == 0 else " ")
        for i in range(150)
    ]
    labels_df = create_labels_df(
        spark, [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(100)]
    )
    model = fit_quality_model(
        with_conflicting_columns(documents(spark, enumerate(texts))), labels_df
    )
    edge_case_rows = [
        (None, text) for text in [*EDGE_CASE_TEXTS, generate_text("long", 300_000)]
    ]
    scored_df = score_quality(
        with_conflicting_columns(
            documents(spark, [*enumerate(texts), *edge_case_rows])
        ),
        model,
    )
    rows = scored_df.collect()
    assert all(
        (row.score > 0.7) == (row.doc_id % 3 > 0)
        for row in rows
        if row.doc_id is not None
    )
    assert all(0 < row.score < 1 for row in rows)
    assert len({row.score for row in rows if not row.text}) == 1
    assert_conflicting_columns_preserved(scored_df)


def test_trains_on_bounded_sample_of_valid_unambiguous_labels(spark):
    docs_df = documents(
        spark, [(doc_id, "a text") for doc_id in (None, 1, 1, 2, 3, 4, 5, 6)]
    )
    labels_df = create_labels_df(
        spark,
        [
            (1, 1),
            (1, 1),
            (2, 1),
            (3, 1),
            (4, 0),
            (4, 1),
            (5, None),
            (6, 7),
            (None, 0),
            (99, 0),
        ],
    )
    for max_rows, smoothed_prior in ((100, 4 / 5), (2, 3 / 4)):
        scores_df = score_quality(
            docs_df, fit_quality_model(docs_df, labels_df, max_training_rows=max_rows)
        ).select("score")
        assert to_sorted_rows(scores_df.distinct()) == [
            (pytest.approx(smoothed_prior),)
        ]
