"""Classify URLs by rule, falling back to character n-gram models. Uses only built-in Spark functions.

One Markov model is trained on the URLs that the rules allow, and another on those they block. A URL's
score is the mean per-character log-likelihood ratio of the block model to the allow model.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthwatt.llm.rows import folded, unnest_rows
from hearthwatt.llm.words import ascii_lower
from hearthwatt.llm.workspace import Workspace, settled
from hearthwatt.operators.skew import join_dimension

ALLOW, BLOCK = "allow", "block"

# One in this many rule-labelled URLs is held out of training to calibrate the scores.
HELD_OUT_ONE_IN = 5
# Broadcast the ratios of this many of the most frequent n-grams. No other n-gram can be a hot join key.
BROADCAST_NGRAMS = 100_000

_START, _END = "\x02", "\x03"
# Visible ASCII minus uppercase letters, plus a placeholder for all other characters and the end marker.
_ALPHABET_SIZE = 94 - 26 + 2
# Log ratios are stored as integer millionths so that their sums do not depend on row order.
_MILLION = 1_000_000
_MIN_VARIANCE = 1e-6


def classify_urls(
    pages_df: DataFrame,
    rules: Mapping[str, str],
    context_chars: int = 4,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Add an allow or block ``verdict`` for each ``url``, along with its ``host``, ``path``, ``rule`` and scores.

    ``rules`` maps a host and path prefix, such as ``example.org/es/`` or ``org/``, to a verdict. A rule matches
    its host and all subdomains if the path starts with its prefix, and the longest match wins. The rules
    are inlined in the query plan, so there should be no more than a few thousand.

    The models predict each character from up to ``context_chars`` preceding ones, interpolating all shorter
    contexts with Witten-Bell smoothing. Each distinct URL counts once. ``log_ratio`` is the per-character
    mean, and ``block_probability`` is that score calibrated on held-out rule-labelled URLs. A URL with no
    matching rule is blocked if the probability exceeds ``block_threshold``. Calibration needs both verdicts
    in the held-out set; otherwise the probability is null and unmatched URLs are allowed.

    A null URL is treated as empty. Without ``://``, host and path are both empty and no rule matches.
    Identical URLs get identical results, and long URLs are never truncated.
    """
    if context_chars < 0:
        raise ValueError("context_chars must not be negative.")
    nested_df = folded(pages_df, url=F.coalesce(F.col("url").cast("string"), F.lit("")))
    with Workspace(pages_df.sparkSession) as workspace:
        urls_df = workspace.settled(
            _with_matching_rule(nested_df.select("url").distinct(), rules).withColumns(
                {
                    "url_id": F.monotonically_increasing_id(),
                    "held_out": F.pmod(F.xxhash64("url"), F.lit(HELD_OUT_ONE_IN)) == 0,
                }
            )
        )
        ngrams_df = _extract_ngrams(urls_df, context_chars)
        verdict_counts = (
            F.count_if(F.col("teaches") == verdict).alias(verdict)
            for verdict in (ALLOW, BLOCK)
        )
        counts_df = workspace.settled(
            ngrams_df.groupBy("ngram").agg(*verdict_counts, F.count("*").alias("uses"))
        )
        ratios_df = workspace.settled(
            _compute_log_ratios(workspace, counts_df, context_chars)
        )
        scored_df = settled(
            urls_df.join(_mean_log_ratios(ngrams_df, ratios_df), "url_id")
        )

    probability = _calibrated_probability(scored_df.filter("held_out"))
    model_verdict = F.when(probability > block_threshold, BLOCK).otherwise(ALLOW)
    return unnest_rows(
        join_dimension(nested_df, scored_df, ["url"], spread_by=["url"]),
        *("host", "path", "rule", "log_ratio"),
        block_probability=probability,
        verdict=F.coalesce("ruled", model_verdict),
    )


def _with_matching_rule(urls_df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add ``host``, ``path``, the longest matching ``rule`` and its verdict, ``ruled``."""
    parsed_rules = []
    for rule, verdict in sorted(
        rules.items(), key=lambda entry: (-len(entry[0]), entry[0])
    ):
        host, slash, path = rule.partition("/")
        if not host or verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"The rule {rule!r} needs a host, and the verdict {ALLOW} or {BLOCK}."
            )
        parsed_rules.append(["." + host.lower(), slash + path, rule, verdict])

    def matches_url(rule: Column) -> Column:
        return F.concat(F.lit("."), "host").endswith(rule[0]) & F.col(
            "path"
        ).startswith(rule[1])

    host, path = (
        F.regexp_extract("url", r"://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return (
        urls_df.withColumns({"host": ascii_lower(host), "path": path})
        .withColumn(
            "winner",
            F.get(
                F.filter(F.lit(parsed_rules).cast("array<array<string>>"), matches_url),
                0,
            ),
        )
        .select(
            "url",
            "host",
            "path",
            F.col("winner")[2].alias("rule"),
            F.col("winner")[3].alias("ruled"),
        )
    )


def _extract_ngrams(urls_df: DataFrame, context_chars: int) -> DataFrame:
    """Explode each URL into one ``ngram`` per character and end marker, with its training label in ``teaches``."""
    normalized = F.lower(F.regexp_replace("url", r"[^\x21-\x7E]", " "))
    padded = F.concat(F.lit(_START * context_chars), normalized, F.lit(_END))
    ngrams = F.regexp_extract_all(padded, F.lit(f"(?=(.{{{context_chars + 1}}}))"), 1)
    training_label = F.when(~F.col("held_out"), F.col("ruled"))
    return urls_df.select(
        "url_id", training_label.alias("teaches"), F.explode(ngrams).alias("ngram")
    )


def _compute_log_ratios(
    workspace: Workspace, counts: DataFrame, context_chars: int
) -> DataFrame:
    """Compute the block-to-allow log-likelihood ratio of each n-gram's last character.

    Each context contributes a discounted probability (``own``) and a backoff weight (``rest``) for the next
    shorter one. An unseen context has backoff weight 1. A context has at most one row per alphabet symbol.
    """
    orders = range(1, context_chars + 2)
    verdicts = (ALLOW, BLOCK)
    suffixes_df = counts.withColumn(
        "suffix", F.explode(F.array(*(F.right("ngram", F.lit(n)) for n in orders)))
    )
    by_context = Window.partitionBy(F.left("suffix", F.length("suffix") - 1))

    def build_smoothing_terms(verdict: str) -> Column:
        total = F.sum(verdict).over(by_context)
        num_distinct = F.count_if(F.col(verdict) > 0).over(by_context)
        prob = F.coalesce(F.try_divide(verdict, total + num_distinct), F.lit(0.0))
        backoff = F.coalesce(
            F.try_divide(num_distinct, total + num_distinct), F.lit(1.0)
        )
        return F.struct(prob.alias("own"), backoff.alias("rest")).alias(verdict)

    def interpolate_probability(verdict: str) -> Column:
        interpolated = F.lit(1 / _ALPHABET_SIZE)
        for n in orders:
            prob, backoff = (
                F.max(F.when(F.length("suffix") == n, F.col(verdict)[field]))
                for field in ("own", "rest")
            )
            interpolated = prob + backoff * interpolated
        return interpolated

    totals_df = suffixes_df.groupBy("suffix").agg(
        *(F.sum(verdict).alias(verdict) for verdict in verdicts)
    )
    model_df = workspace.settled(
        totals_df.select("suffix", *map(build_smoothing_terms, verdicts))
    )
    log_ratio = F.round(
        F.log(interpolate_probability(BLOCK) / interpolate_probability(ALLOW))
        * _MILLION
    ).cast("long")
    joined_df = join_dimension(
        suffixes_df.drop(*verdicts), model_df, ["suffix"], spread_by=["ngram"]
    )
    return joined_df.groupBy("ngram", "uses").agg(log_ratio.alias("ratio"))


def _mean_log_ratios(df: DataFrame, ratios: DataFrame) -> DataFrame:
    """Compute each URL's mean ``log_ratio``. Frequent n-grams use a broadcast join; only rare ones are shuffled."""
    frequent_df = F.broadcast(
        ratios.orderBy(F.desc("uses"), "ngram").limit(BROADCAST_NGRAMS)
    )
    joined_df = df.join(frequent_df, "ngram").unionByName(
        df.join(frequent_df, "ngram", "left_anti").join(ratios, "ngram")
    )
    return joined_df.groupBy("url_id").agg(
        (F.sum("ratio") / F.count("*") / _MILLION).alias("log_ratio")
    )


def _calibrated_probability(held_out: DataFrame) -> Column:
    """Return the block probability given ``log_ratio``, modelling both classes as Gaussians with pooled variance."""
    moments_df = held_out.groupBy("ruled").agg(
        F.count("*"), F.avg("log_ratio"), F.var_pop("log_ratio")
    )
    stats_by_verdict = {verdict: stats for verdict, *stats in moments_df.collect()}
    if ALLOW not in stats_by_verdict or BLOCK not in stats_by_verdict:
        return F.lit(None).cast("double")
    (n_allow, allow_mean, allow_var), (n_block, block_mean, block_var) = (
        stats_by_verdict[ALLOW],
        stats_by_verdict[BLOCK],
    )
    pooled_var = max(
        (n_allow * allow_var + n_block * block_var) / (n_allow + n_block), _MIN_VARIANCE
    )
    slope = max(block_mean - allow_mean, 0.0) / pooled_var
    log_odds = slope * (F.col("log_ratio") - (allow_mean + block_mean) / 2) + math.log(
        n_block / n_allow
    )
    return 1 / (1 + F.exp(-log_odds))
