import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hearthwatt.llm import url_filter
from hearthwatt.llm.queries import URL_RULES
from hearthwatt.llm.url_filter import classify_urls
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support.compare import to_sorted_rows
from tests.support.tables import create_df_from_tuples


def pages(spark, urls):
    return create_df_from_tuples(spark, "page_id long, url string", enumerate(urls))


def ngrams(url, context_chars):
    padded = "\x02" * context_chars + re.sub(r"[^\x21-\x7e]", " ", url).lower() + "\x03"
    return [
        padded[start : start + context_chars + 1]
        for start in range(len(padded) - context_chars)
    ]


def fit_witten_bell(urls, context_chars):
    next_char_counts = defaultdict(Counter)
    for ngram in (ngram for url in urls for ngram in ngrams(url, context_chars)):
        for start in range(len(ngram)):
            next_char_counts[ngram[start:-1]][ngram[-1]] += 1

    def probability(ngram):
        lower_order_prob = probability(ngram[1:]) if len(ngram) > 1 else 1 / 70
        counts = next_char_counts[ngram[:-1]]
        return (
            (counts[ngram[-1]] + len(counts) * lower_order_prob)
            / (counts.total() + len(counts))
            if counts
            else lower_order_prob
        )

    return probability


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    long_path = "/es/" + "é0" * 100_000
    cases = [
        (
            "HTTP://WWW.Example.ORG/es/1?x#y",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/10",
            "example.org",
            "/en/10",
            "example.org/en/1",
            "block",
        ),
        *[("http://example.org/ES/", "example.org", "/ES/", "org/", "allow")] * 2,
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("x://Ä.com/de/\n?u=http://a.org/", "Ä.com", "/de/\n", "com/de/", "block"),
        (
            f"http://example.org{long_path}",
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
        ("http://a.org?/", "a.org", "", None, None),
        ("http://a.borg/", "a.borg", "/", None, None),
        ("http://a.org:80/", "a.org:80", "/", None, None),
        *[(url, "", "", None, None) for url in ("example.org/es/", "", None)],
    ]
    classified_df = classify_urls(
        with_conflicting_columns(pages(spark, [case[0] for case in cases])), URL_RULES
    )
    rows = classified_df.orderBy("page_id").collect()
    assert [
        (row.url, row.host, row.path, row.rule, row.rule and row.verdict)
        for row in rows
    ] == cases
    assert {row.verdict for row in rows} == {"allow", "block"}
    assert_conflicting_columns_preserved(classified_df)


@pytest.mark.usefixtures("as_if_large")
def test_models_match_reference_and_generalize_to_unseen_hosts(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "BROADCAST_NGRAMS", 30)
    rng = random.Random(0)
    topics = {
        "allow": ["history", "physics", "Garden", "poésie"],
        "block": ["casino", "jackpot", "pills", "free-$$"],
    }

    def generate_url(host, verdict):
        return f"https://{host}/{'/'.join(rng.choices(topics[verdict], k=3))}/{rng.randrange(999)}"

    matched_urls = [
        generate_url(f"{name}.test", verdict)
        for name, verdict in (("a", "allow"), ("b", "block"))
        for _ in range(100)
    ]
    unmatched_url_verdicts = {
        generate_url("new.example", verdict): verdict
        for verdict in topics
        for _ in range(30)
    }
    pages_df = pages(
        spark, [*matched_urls, *unmatched_url_verdicts, *[matched_urls[0]] * 100]
    ).withColumn("held", F.pmod(F.xxhash64("url"), 5) == 0)
    rows = classify_urls(
        pages_df, {"a.test": "allow", "b.test/": "block"}, context_chars=2
    ).collect()

    assert {
        row.url: row.verdict for row in rows if row.rule is None
    } == unmatched_url_verdicts
    training_sets = (
        {
            row.url
            for row in rows
            if row.rule and not row.held and row.verdict == verdict
        }
        for verdict in topics
    )
    allow_model, block_model = (fit_witten_bell(urls, 2) for urls in training_sets)
    for row in rows:
        log_ratios = [
            math.log(block_model(ngram) / allow_model(ngram))
            for ngram in ngrams(row.url, 2)
        ]
        assert row.log_ratio == pytest.approx(
            sum(log_ratios) / len(log_ratios), abs=1e-6
        )
        assert (row.block_probability > 0.5) == (row.verdict == "block")


def test_allows_all_urls_when_there_are_no_rules(spark):
    classified_df = classify_urls(
        pages(spark, ["http://a.test/", None]), {}, context_chars=0
    )
    assert (
        to_sorted_rows(
            classified_df.select("log_ratio", "block_probability", "verdict")
        )
        == [(0.0, None, "allow")] * 2
    )
