import math
from collections import Counter

import pytest

from hearthwatt.llm.curriculum import (
    mix_in_training_order,
    plan_curriculum,
    schedules_by_name,
    round_robin_schedules,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import to_sorted_rows
from tests.support.tables import create_df_from_tuples


def corpus(spark, sizes_by_source):
    doc_specs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    rows = [
        (doc_id, generate_text(doc_id, size), source)
        for doc_id, (source, size) in enumerate(doc_specs)
    ]
    return create_df_from_tuples(spark, "doc_id long, text string, source string", rows)


@pytest.mark.usefixtures("as_if_large", "many_partitions")
def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark):
    # In code point order, the weights are Z 1, a 2, b 3, é 1 and null 2. Source b hits its cap first, then null.
    docs_df = corpus(
        spark,
        {"a": [10] * 40, "Z": [7] * 100, "é": [12] * 8, None: [9] * 10, "b": [1, 3]},
    )
    plan_rows = plan_curriculum(docs_df, round_robin_schedules([1], [2], [3])).collect()
    targets = {"Z": 252, "a": 504, "b": 12, "é": 252, None: 270}
    assert {row.source: row.target for row in plan_rows} == pytest.approx(targets)
    for source, target in targets.items():
        source_rows = [row for row in plan_rows if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(
            row.taken == row.size * len(row.positions) <= 3 * row.size
            for row in source_rows
        )
    assert (
        plan_curriculum(
            docs_df.repartition(5), round_robin_schedules([1], [2], [3])
        ).collect()
        == plan_rows
    )


def test_positions_follow_inverse_cdf_of_schedule(spark):
    docs_df = corpus(
        spark, {"rising": [1] * 50, "paused": [1] * 50, "unnamed": [1] * 5}
    )
    plan_rows = plan_curriculum(
        docs_df,
        schedules_by_name({"rising": [0, 2], "paused": [3, 0, 0, 3]}),
        100 / 105,
    ).collect()
    positions = {source: [] for source in ("rising", "paused", "unnamed")}
    for row in plan_rows:
        positions[row.source] += row.positions
    quantiles = [(i + 0.5) / 50 for i in range(50)]
    first_half = [(1 - math.sqrt(1 - 2 * quantile)) / 3 for quantile in quantiles[:25]]
    assert positions["rising"] == pytest.approx(
        [math.sqrt(quantile) for quantile in quantiles]
    )
    assert positions["paused"] == pytest.approx(
        first_half + [1 - position for position in reversed(first_half)]
    )
    assert positions["unnamed"] == []


@pytest.mark.usefixtures("many_partitions")
def test_mix_shifts_between_sources(spark):
    docs_df = with_conflicting_columns(
        corpus(spark, {"web": [5] * 300, "books": [5] * 100})
    )
    mixed_df = mix_in_training_order(
        docs_df, schedules_by_name({"web": [1, 0], "books": [0, 1]})
    )
    rows = mixed_df.collect()
    books_by_quarter = [
        sum(row.source == "books" for row in rows[start : start + 100])
        for start in range(0, 400, 100)
    ]
    assert books_by_quarter == pytest.approx([12.5, 37.5, 62.5, 87.5], abs=1)
    assert set(
        Counter(row.doc_id for row in rows if row.source == "books").values()
    ) == {2}
    assert mixed_df.columns == docs_df.columns
    assert_conflicting_columns_preserved(mixed_df)


def test_handles_nulls_duplicate_rows_and_very_long_text(spark):
    rows = [
        (None, "a b", None),
        (None, "a b", None),
        (1, None, None),
        (2, " ", "blank"),
        (3, "w " * 200_000, "long"),
    ]
    plan_df = plan_curriculum(
        create_df_from_tuples(spark, "doc_id long, text string, source string", rows),
        round_robin_schedules([1]),
    )
    assert to_sorted_rows(
        plan_df.select("doc_id", "size", "source_size", "target", "taken")
    ) == [
        *[(None, 2, 4, 12.0, 6)] * 2,
        (1, 0, 4, 12.0, 0),
        (2, 0, 0, 0.0, 0),
        (3, 200_000, 200_000, 199_992.0, 200_000),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_heavily_duplicated_row_is_spread_evenly_across_training(spark):
    rows = [(None, "same text", "web")] * 200 + [
        (doc_id, f"text {doc_id}", "web") for doc_id in range(400)
    ]
    docs_df = create_df_from_tuples(
        spark, "doc_id long, text string, source string", rows
    )
    first_run, second_run = (
        mix_in_training_order(
            docs_df.repartition(n), round_robin_schedules([1])
        ).collect()
        for n in (2, 5)
    )
    duplicates_by_third = [
        sum(row.doc_id is None for row in first_run[start : start + 200])
        for start in (0, 200, 400)
    ]
    assert duplicates_by_third == pytest.approx([200 / 3] * 3, abs=20)
    assert Counter(map(tuple, first_run)) == Counter(rows)
    assert first_run == second_run
