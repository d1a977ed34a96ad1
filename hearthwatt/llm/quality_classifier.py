"""Document quality classifier: a small, interpretable rule ensemble trained on statistics of labelled texts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthwatt.llm.rows import folded, unnest_rows
from hearthwatt.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from hearthwatt.llm.text_statistics import compression_ratios, text_counts

# Maps each ratio feature to its (numerator, denominator) text counts.
_RATIO_FEATURES = {
    "chars_per_word": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "full_stops_per_word": ("n_full_stops", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
}
FEATURES = ("n_words", "compression_ratio", *_RATIO_FEATURES)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_training_rows: int = 20_000,
    n_trees: int = 40,
    max_depth: int = 3,
    penalty: float = 0.001,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble that predicts ``label_col`` from ``text``, joining ``labels`` to ``docs`` on ``doc_id``.

    Trains on at most ``max_training_rows`` labelled documents, sampled by id hash. Only their ids and labels
    are broadcast, and only their features and labels are collected. A higher ``penalty`` keeps fewer rules.

    Labels other than 0 and 1, null ids, and ids with conflicting labels are ignored, and duplicate rows
    count once. Unless both classes are present, the model gives every text the same score.
    """
    label = F.col(label_col).cast("double")
    sample_key = F.xxhash64(F.lit(seed), "doc_id")
    valid_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(label).alias("label"))
        .filter(F.col("label").isin(0, 1))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_labels = F.broadcast(
        valid_labels.orderBy(sample_key, "doc_id").limit(max_training_rows)
    )
    examples = _with_features(
        docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    )
    deduplicated = examples.select("row.doc_id", "row.label", *FEATURES).distinct()
    sample = (
        deduplicated.orderBy(sample_key, *FEATURES)
        .limit(max_training_rows)
        .select("label", *FEATURES)
    )
    targets, *columns = (
        np.array(sample.collect(), np.float64).reshape(-1, 1 + len(FEATURES)).T
    )
    return fit_rule_ensemble(
        dict(zip(FEATURES, columns, strict=True)),
        targets,
        n_trees,
        max_depth,
        penalty,
        seed,
    )


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add ``score``, the predicted probability of label 1, based only on the full ``text``. Requires no shuffle.

    Null text is scored as empty text, with all ratio features 0. Identical texts get identical scores.
    """
    return unnest_rows(
        _with_features(docs),
        score=model.probability({name: F.col(name) for name in FEATURES}),
    )


def _with_features(docs: DataFrame) -> DataFrame:
    def safe_ratio(numerator: str, denominator: str) -> Column:
        return F.col("counts")[numerator] / F.greatest(
            F.col("counts")[denominator], F.lit(1)
        )

    return folded(
        docs,
        counts=text_counts(F.col("text")),
        ratios=compression_ratios(F.col("text")),
    ).select(
        "row",
        F.col("counts.n_words").alias("n_words"),
        F.col("ratios.whole").alias("compression_ratio"),
        *(
            safe_ratio(*count_fields).alias(name)
            for name, count_fields in _RATIO_FEATURES.items()
        ),
    )
