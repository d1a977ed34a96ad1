"""Tests that approximate aggregations match exact results within their stated error bounds."""

import pytest

from hearthwatt.plans.estimates import (
    QUANTILES,
    approx_active_devices,
    approx_heavy_homes,
    approx_power_quantiles,
)
from hearthwatt.plans.points_sql import POINTS
from tests.support.compare import to_sorted_rows, run_sql


@pytest.fixture(params=["large", "awkward"])
def source(request, data_root, awkward):
    return awkward if request.param == "awkward" else str(data_root / "sf0.1")


def test_active_homes_and_devices(spark, source):
    exact_sql = f"""
        WITH {POINTS}, active AS (SELECT DISTINCT day, hogar, id_disp FROM dated)
        SELECT d.day, count(DISTINCT hogar) FILTER (a.day = d.day), count(DISTINCT id_disp) FILTER (a.day = d.day),
               count(DISTINCT hogar), count(DISTINCT id_disp)
        FROM (SELECT DISTINCT day FROM active) d JOIN active a ON d.day - a.day BETWEEN 0 AND 29 GROUP BY d.day"""
    actual = to_sorted_rows(approx_active_devices(spark, source))
    for (day, *estimates), (exact_day, *exact_counts) in zip(
        actual, to_sorted_rows(run_sql(source, exact_sql)), strict=True
    ):
        assert day == exact_day
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_power_quantiles(spark, source):
    exact_sql = f"""
        WITH {POINTS} SELECT tipo_disp, list_sort(list(abs(v * i))) FROM clean
        WHERE isfinite(v) AND isfinite(i) GROUP BY tipo_disp"""
    actual = to_sorted_rows(approx_power_quantiles(spark, source))
    expected = to_sorted_rows(run_sql(source, exact_sql))
    for (device_type, count, *estimates, max_power), (expected_type, powers) in zip(
        actual, expected, strict=True
    ):
        assert (device_type, count, max_power) == (
            expected_type,
            len(powers),
            powers[-1],
        )
        assert estimates == sorted(estimates)
        for quantile, estimate in zip(QUANTILES.values(), estimates):
            ranks = (rank for rank, power in enumerate(powers, 1) if power == estimate)
            assert any(
                abs(rank - quantile * count) <= count / 200 + 1 for rank in ranks
            )


def test_heavy_hitter_homes(spark, source):
    counts = to_sorted_rows(
        run_sql(
            source,
            "SELECT hogar, count(*) FROM readings WHERE hogar IS NOT NULL GROUP BY hogar",
        )
    )
    total = sum(count for _, count in counts)
    expected = [(home, count, total) for home, count in counts if count >= total / 1000]
    assert to_sorted_rows(approx_heavy_homes(spark, source)) == expected
