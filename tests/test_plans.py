"""Tests for query plan properties that cannot be verified from results alone."""

import re

import pytest

from hearthwatt.model import HOMES, READINGS, TOPIC_RECORDS
from hearthwatt.operators.skew import MAX_HOT_KEYS, join_dimension
from hearthwatt.plans.billing import bill_corrections, tariff_revenue
from hearthwatt.plans.energy import home_peak_demand, top_consumers
from hearthwatt.plans.point_upkeep import roll_up_affected_hours
from hearthwatt.plans.points import (
    get_latest_points,
    points_line_export,
    with_point_fields,
)
from hearthwatt.plans.registry import (
    home_inventory,
    points_enriched,
    sender_id_repairs,
    unregistered_devices,
)
from hearthwatt.plans.supply import power_quality_daily
from hearthwatt.plans.telemetry import clean_readings, with_reading_fields
from hearthwatt.sources.inputs import read_table, read_tables
from hearthwatt.sources.warehouse import Warehouse
from hearthwatt.streaming.devices import DISTINCT_READINGS
from tests.support import tables


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_decoding_points_parses_json_once_without_shuffle(spark, sample, plan_of):
    decoded_df = with_reading_fields(read_table(spark, sample, TOPIC_RECORDS))
    plan = plan_of(with_point_fields(clean_readings(decoded_df)))
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("from_json(StructField(hogar") == 1


def test_point_deduplication_partially_aggregates_before_single_shuffle(
    spark, sample, plan_of
):
    plan = plan_of(get_latest_points(read_table(spark, sample, READINGS)))
    assert re.findall(r"\w+Aggregate|Exchange|Sort", plan) == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]


def test_billing_pushes_down_period_filter_and_prunes_columns(spark, sample, plan_of):
    scan = re.search(
        r"readings\.parquet.*?ReadSchema: \S+",
        plan_of(tariff_revenue(spark, sample), "formatted"),
        re.S,
    )
    assert "GreaterThanOrEqual(tm," in scan[0] and "LessThanOrEqual(tm," in scan[0]
    assert set(re.findall(r"[<,](\w+):", scan[0])) == {
        "reading_id",
        "hogar",
        "tipo_disp",
        "id_disp",
        "e",
        "tm",
    }


def test_ranking_applies_group_limit_before_shuffle(spark, sample, plan_of):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of(top_consumers(spark, sample))
    )


def test_unused_device_list_aggregation_is_pruned(spark, sample, plan_of):
    assert "collect_list" not in plan_of(
        home_inventory(spark, sample).drop("device_ids")
    )


@pytest.mark.usefixtures("as_if_large")
def test_salting_preserves_column_pruning(spark, sample, plan_of):
    schemas = re.findall(
        r"ReadSchema: \S+", plan_of(home_peak_demand(spark, sample), "formatted")
    )
    assert any(",e:double" in schema for schema in schemas)
    assert not any(",v:double" in schema for schema in schemas)


@pytest.mark.usefixtures("as_if_large")
def test_large_dimension_join_broadcasts_only_bounded_hot_key_list(
    spark, sample, plan_of
):
    readings, homes = read_tables(spark, sample, READINGS, HOMES)
    plan = plan_of(
        join_dimension(
            readings,
            homes.withColumnRenamed("home_id", "hogar"),
            ["hogar"],
            spread_by=["reading_id"],
        )
    )
    assert "SortMergeJoin" in plan
    assert plan.count("BroadcastExchange") == plan.count(
        f"TakeOrderedAndProject(limit={MAX_HOT_KEYS}"
    )


@pytest.mark.parametrize(
    ("job", "most"),
    [
        (bill_corrections, 1),
        (points_enriched, 2),
        (points_line_export, 1),
        (power_quality_daily, 1),
        (sender_id_repairs, 1),
        (unregistered_devices, 1),
    ],
)
@pytest.mark.usefixtures("as_if_large")
def test_total_readings_scans_per_job_stay_within_limit(
    spark, sample, plan_of, monkeypatch, job, most
):
    df_class, captured_dfs = type(spark.range(0)), []
    original_write = df_class.write.fget

    def spy_write(df):
        captured_dfs.append(df)
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(spy_write))
    captured_dfs.append(job(spark, sample))
    assert (
        1
        <= sum(
            plan_of(df, "formatted").count("readings.parquet") for df in captured_dfs
        )
        <= most
    )


def test_rollup_refresh_reads_only_affected_hours(spark, sample, plan_of):
    hour_start = tables.to_epoch_ms("2024-02-01 10:00")
    batch_df = tables.create_df(
        spark, READINGS, tables.readings({"tm": hour_start + 5})
    )
    plan = plan_of(
        roll_up_affected_hours(read_table(spark, sample, READINGS), batch_df),
        "formatted",
    )
    assert (
        f"GreaterThanOrEqual(tm,{hour_start})" in plan
        and f"LessThanOrEqual(tm,{hour_start + 3_599_999})" in plan
    )


def test_batch_time_range_is_pushed_down_to_stored_table(spark, target, plan_of):
    stored_df, batch_df = (
        tables.create_df(spark, READINGS, tables.readings({"tm": tm}, {"tm": tm + 9}))
        for tm in (100, 500)
    )
    with Warehouse(spark, target).transaction() as tx:
        tx.append(DISTINCT_READINGS, stored_df)
        plan = plan_of(tx.absent(DISTINCT_READINGS, batch_df), "formatted")
    assert "And(GreaterThanOrEqual(tm,500),LessThanOrEqual(tm,509))" in plan
