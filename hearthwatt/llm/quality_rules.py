"""Rule-based quality filter that rejects text whose compression ratio is too low or too high for prose.

Boilerplate and spam are highly compressible, while keys, encoded data and noise barely compress. Prose falls
in a band between the two. The band shifts lower for longer texts because the compressor has more context.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthwatt.functions import first_matching_reason
from hearthwatt.llm.rows import folded, unnest_rows
from hearthwatt.llm.text_statistics import compression_ratios, text_counts


class CompressionBand(NamedTuple):
    """The accepted range of compression ratios for prose of ``n_bytes`` bytes."""

    n_bytes: int
    low: float
    high: float


# Latin-script prose falls near the middle of each band. The margins allow for multi-byte scripts.
PROSE_COMPRESSION_BANDS = (
    CompressionBand(64, 0.40, 1.40),
    CompressionBand(128, 0.36, 1.15),
    CompressionBand(256, 0.32, 0.95),
    CompressionBand(512, 0.28, 0.84),
    CompressionBand(1_024, 0.24, 0.76),
    CompressionBand(4_096, 0.19, 0.68),
    CompressionBand(16_384, 0.16, 0.64),
    CompressionBand(1_048_576, 0.12, 0.60),
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet. All bounds are inclusive."""

    min_words: int = 20
    max_repeat_percent: int = 30
    # Sorted by ascending length. Bounds between two lengths are interpolated on a log scale.
    bands: Sequence[CompressionBand] = PROSE_COMPRESSION_BANDS
    # Per-chunk ratios catch low-quality sections that the whole-text ratio averages out.
    chunk_bytes: int = 1_024
    max_bad_chunk_percent: int = 30


def evaluate_quality(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Add quality metrics and a pass/fail result for each document's full ``text``. Requires no shuffle.

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``: see ``text_counts``.
    - ``base_failed``: the text has too few words, or too many of them are in repeated passages.
    - ``compression_ratio``, ``n_chunks``, and ``n_bad_chunks`` (chunks outside the band for their size).
    - ``reason``: the first failed rule, or null. ``kept``: whether all rules passed.

    Null and empty texts have no words and fail. Rows are evaluated independently, so ids and duplicates
    do not affect the result.
    """
    evaluated = _apply_quality_rules(docs, thresholds)
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    result_cols = (
        "base_failed",
        "compression_ratio",
        "n_chunks",
        "n_bad_chunks",
        "reason",
    )
    return unnest_rows(
        evaluated, *count_cols, *result_cols, kept=F.col("reason").isNull()
    )


def drop_low_quality(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, unchanged."""
    return unnest_rows(
        _apply_quality_rules(docs, thresholds).filter(F.col("reason").isNull())
    )


def _apply_quality_rules(docs: DataFrame, thresholds: QualityThresholds) -> DataFrame:
    low, high = _interpolate_band(thresholds.bands, F.col("n_bytes"))
    chunk_band = _interpolate_band(thresholds.bands, F.lit(thresholds.chunk_bytes))
    too_short = F.col("n_words") < thresholds.min_words
    too_many_repeats = 100 * F.col(
        "n_repeat_words"
    ) > thresholds.max_repeat_percent * F.col("n_words")
    reason = first_matching_reason(
        too_short=too_short,
        repeated_passages=too_many_repeats,
        repetitive=F.col("compression_ratio") < low,
        incompressible=F.col("compression_ratio") > high,
        bad_chunks=100 * F.col("n_bad_chunks")
        > thresholds.max_bad_chunk_percent * F.col("n_chunks"),
    )
    text = F.col("text")
    return (
        folded(
            docs,
            counts=text_counts(text),
            ratios=compression_ratios(text, thresholds.chunk_bytes),
        )
        .select(
            "row",
            "counts.*",
            F.col("ratios.whole").alias("compression_ratio"),
            F.size("ratios.chunks").alias("n_chunks"),
            F.size(
                F.filter("ratios.chunks", lambda ratio: ~ratio.between(*chunk_band))
            ).alias("n_bad_chunks"),
        )
        .withColumns({"base_failed": too_short | too_many_repeats, "reason": reason})
    )


def _interpolate_band(
    bands: Sequence[CompressionBand], n_bytes: Column
) -> tuple[Column, Column]:
    """Interpolate the (low, high) ratio bounds for ``n_bytes``, clamping to the first and last bands."""
    low = F.lit(bands[0].low)
    high = F.lit(bands[0].high)
    for left, right in pairwise(bands):
        clamped = F.least(
            F.greatest(n_bytes, F.lit(left.n_bytes)), F.lit(right.n_bytes)
        )
        weight = F.log(clamped / left.n_bytes) / math.log(right.n_bytes / left.n_bytes)
        low = low + weight * (right.low - left.low)
        high = high + weight * (right.high - left.high)
    return low, high
