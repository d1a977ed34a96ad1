"""Small synthetic corpora and reference implementations shared across tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.tables import create_df_from_tuples

EDGE_CASE_TEXTS = [None, "", " \t\r\n\x0b\x0c", "one", " Two\twords ", "\x00 \x00"]
EDGE_CASE_TEXTS += ["no\u00a0break\u2003here", "ÄÖ 日本語 😀"]

# Names that the operators use for their intermediate columns.
INTERNAL_COLUMN_NAMES = (
    *(
        "row",
        "doc",
        "variant",
        "spans",
        "cut",
        "counts",
        "ratios",
        "block",
        "origin",
        "ticket",
        "middle",
    ),
    *(
        "rank",
        "serial",
        "node",
        "digest",
        "group",
        "lowest",
        "usable",
        "ruled",
        "_lane",
        "odd.name",
    ),
    *("due", "slots", "place", "position", "_metadata"),
)

_SYLLABLES = [
    "an",
    "ble",
    "ca",
    "do",
    "er",
    "fü",
    "ing",
    "ko",
    "ly",
    "ment",
    "né",
    "or",
    "pa",
    "st",
    "th",
    "tion",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: object, num_words: int) -> str:
    """Generate synthetic words that compress about as well as natural text."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: object, num_replacements: int) -> str:
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def generate_texts_with_duplicates() -> list[tuple[int, str | None]]:
    """Generate (id, text) rows with exact duplicates, near duplicates, repetitive texts and edge cases.

    About a third of the texts share a common passage.
    """
    passage = generate_text("passage", 40)
    duplicate = generate_text("copied", 60)
    texts = [generate_text(i, 10 + 7 * i) for i in range(30)]
    texts += [
        f"{generate_text(-i, i)} {passage} {generate_text(i / 7, 25)}"
        for i in range(1, 50)
    ]
    texts += [duplicate] * 25 + [
        replace_random_words(duplicate, i, 1) for i in range(15)
    ]
    texts += [
        duplicate.replace(" ", " \n"),
        duplicate.upper(),
        "la " * 300,
        "é" * 400,
        f"{generate_text('twice', 30)} " * 2,
    ]
    texts += [passage[:130], passage[130:], *EDGE_CASE_TEXTS]
    random.Random(0).shuffle(texts)
    return list(zip(random.Random(1).sample(range(-50, 500), len(texts)), texts))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with three partitions from (doc_id, text) rows."""
    return create_df_from_tuples(spark, "doc_id long, text string", rows).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in INTERNAL_COLUMN_NAMES)
    )


def assert_conflicting_columns_preserved(result_df: DataFrame) -> None:
    rows = result_df.toArrow().to_pylist()
    assert rows and all(
        row[name] == "mine" for row in rows for name in INTERNAL_COLUMN_NAMES
    )


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
