"""Tests for the warehouse tables written by batch jobs, including idempotent reruns."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from hearthwatt import model
from hearthwatt.model import POINTS
from hearthwatt.plans import (
    anomalies,
    billing,
    point_upkeep,
    removals,
)
from hearthwatt.plans.anomalies_sql import DETECTED_ANOMALIES
from hearthwatt.sources.inputs import read_table
from hearthwatt.sources.warehouse import Warehouse
from tests.support.compare import (
    assert_rows_equal,
    assert_results_equal,
    to_sorted_rows,
    run_sql,
)
from tests.support.plans import shuffles_of, written_frames
from tests.support.tables import parse_utc, to_epoch_ms, readings, write_tables


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_detected_anomalies_match_sql_and_have_unique_ids(spark, request, tables):
    source = request.getfixturevalue(tables)
    anomalies_df = anomalies.anomalies_from_readings(spark, source)
    assert_results_equal(
        anomalies_df.drop("anomaly_id"), run_sql(source, DETECTED_ANOMALIES)
    )
    assert (
        anomalies_df.filter("anomaly_id > 0").select("anomaly_id").distinct().count()
        == anomalies_df.count()
    )


@pytest.mark.parametrize(
    ("job", "incoming", "quarantine"),
    [
        (anomalies.anomaly_log_load, model.ANOMALY_LOG, anomalies.REJECTED_REPORTS),
        (billing.bill_pricing_load, model.BILL_DRAFTS, billing.REJECTED_DRAFTS),
    ],
    ids=["reports", "drafts"],
)
def test_each_incoming_row_is_either_loaded_or_quarantined(
    spark, awkward, target, job, incoming, quarantine
):
    loaded_keys_df = job(spark, awkward, target).select(*incoming.key)
    rejected_df = Warehouse(spark, target).read(quarantine).dropna(subset="reason")
    input_keys_df = (
        read_table(spark, awkward, incoming).select(*incoming.key).distinct()
    )
    assert_results_equal(
        loaded_keys_df.union(rejected_df.select(*incoming.key)), input_keys_df
    )
    assert {"unknown_home", "key_taken"} < {
        reason for (reason,) in to_sorted_rows(rejected_df.select("reason"))
    }


def test_later_billing_day_adds_only_new_period(spark, awkward, target):
    bill_count = billing.energy_bills_from_readings(spark, awkward, target).count()
    rerun_df = billing.energy_bills_from_readings(
        spark, awkward, target, billing_day=date(2024, 3, 16)
    )
    assert to_sorted_rows(rerun_df.agg(F.count("*"), F.max("billing_period_end"))) == [
        (bill_count, date(2024, 3, 16))
    ]
    assert (
        Warehouse(spark, target)
        .read(model.ENERGY_BILLS)
        .select("bill_id")
        .distinct()
        .count()
        == bill_count // 6 * 7
    )


def test_delete_propagates_to_loaded_anomalies_and_bills(spark, tmp_path):
    report = {"anomaly_type": "power_spike", "detected_at": parse_utc("2024-02-01")}
    period = {
        "billing_period_start": date(2024, 1, 1),
        "billing_period_end": date(2024, 1, 31),
    }
    tables = dict.fromkeys(model.REGISTRY_TABLES, ()) | {
        model.TARIFFS: [
            {"tariff_id": 1, "tariff_name": "flat_rate", "price_per_kwh": 0.18}
        ],
        model.HOMES: [{"home_id": home, "tariff_id": 1} for home in "AB"],
        model.DEVICES: [
            {
                "device_id": "D",
                "home_id": "B",
                "device_type": "nevera",
                "max_power": 150.0,
            }
        ],
        model.ANOMALY_LOG: [
            {"anomaly_id": 1, "home_id": "A", **report},
            {"anomaly_id": 2, "home_id": "B", "device_id": "D", **report},
        ],
        model.BILL_DRAFTS: [
            {"bill_id": n, "home_id": home, "total_consumption_kwh": 5.0, **period}
            for n, home in enumerate("AB")
        ],
        model.REMOVAL_REQUESTS: [
            {"request_id": 1, "home_id": "A", "device_id": "D", "tariff_id": 1}
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    anomalies.anomaly_log_load(spark, data_dir, data_dir)
    billing.bill_pricing_load(spark, data_dir, data_dir)

    results = to_sorted_rows(removals.delete_restrict(spark, data_dir, data_dir))
    assert results == [
        ("devices", "D", "deleted", 0),
        ("homes", "A", "deleted", 0),
        ("tariffs", "1", "refused", 2),
    ]
    snapshot = Warehouse(spark, data_dir).snapshot()
    assert to_sorted_rows(
        snapshot.read(model.ANOMALIES).select("anomaly_id", "device_id")
    ) == [(2, None)]
    assert to_sorted_rows(snapshot.read(model.ENERGY_BILLS).select("home_id")) == [
        ("B",)
    ]


def test_reports_appended_after_delete_are_still_read(spark, tmp_path):
    tables = {
        model.DEVICES: [],
        model.REMOVAL_REQUESTS: [],
        model.ANOMALY_LOG: [{"anomaly_id": 1}],
    }
    data_dir = write_tables(tmp_path, tables)
    removals.delete_set_null(spark, data_dir, data_dir)
    write_tables(tmp_path, {model.ANOMALY_LOG: [{"anomaly_id": 2}]})
    assert to_sorted_rows(
        read_table(spark, data_dir, model.ANOMALY_LOG).select("anomaly_id")
    ) == [(1,), (2,)]


def test_delete_restrict_removes_exactly_the_rows_reported_as_deleted(
    spark, awkward, target
):
    results = to_sorted_rows(removals.delete_restrict(spark, awkward, target))
    for table in model.REGISTRY_TABLES[:-1]:
        deleted_keys = {
            key
            for name, key, status, _ in results
            if (name, status) == (table.name, "deleted")
        }
        expected = [
            row
            for row in to_sorted_rows(read_table(spark, awkward, table))
            if str(row[0]) not in deleted_keys
        ]
        assert deleted_keys
        assert_rows_equal(
            to_sorted_rows(Warehouse(spark, target).read(table)), expected
        )


def test_retention_cutoff_advances_and_quarantines_expired_points(
    spark, tmp_path, target
):
    timestamps = [
        to_epoch_ms("2023-11-16 10:00"),
        to_epoch_ms("2023-11-16 11:00"),
        to_epoch_ms("2023-11-17"),
        to_epoch_ms("2023-11-17 01:00"),
    ]
    tables = {
        model.READINGS: readings(*({"tm": tm} for tm in timestamps * 2)),
        model.TOPIC_RECORDS: [],
    }
    source = write_tables(tmp_path / "source", tables)

    def run_retention(as_of):
        return to_sorted_rows(
            point_upkeep.points_compact_retain(spark, source, target, as_of=as_of).drop(
                "day"
            )
        )

    assert run_retention(date(2024, 2, 15)) == [
        ("daily", 1, 2, 0.2),
        ("raw", 2, 2, 0.2),
    ]
    point_upkeep.points_replay_merge(spark, source, target)
    assert run_retention(date(2024, 2, 16)) == [
        ("daily", 1, 2, 0.2),
        ("daily", 1, 2, 0.2),
    ]
    assert (
        Warehouse(spark, target).read(point_upkeep.POINTS_PAST_RETENTION).count() == 2
    )


def test_compaction_failure_causes_no_data_loss(spark, tmp_path, target, monkeypatch):
    source = write_tables(
        tmp_path / "source",
        {model.READINGS: readings({"tm": to_epoch_ms("2023-01-01")}, {}, {"e": 7.0})},
    )
    apply_retention = point_upkeep.apply_retention

    def apply_retention_then_fail(tx, keep_from):
        apply_retention(tx, keep_from)
        raise OSError("stopped by the test")

    monkeypatch.setattr(point_upkeep, "apply_retention", apply_retention_then_fail)
    with pytest.raises(OSError, match="stopped by the test"):
        point_upkeep.points_compact_retain(spark, source, target)
    assert to_sorted_rows(
        Warehouse(spark, target).read(POINTS).select("reading_id", "energy_wh")
    ) == [(1, 100.0), (3, 7.0)]


def test_backfill_shuffles_points_once_per_write(spark, awkward, target):
    with written_frames(spark) as written_dfs:
        point_upkeep.points_replay_merge(spark, awkward, target)
    archive_shuffles, merge_shuffles = map(shuffles_of, written_dfs)
    assert archive_shuffles == ["range"]
    # The upstream hash shuffle selects the latest topic record for each point.
    assert merge_shuffles == ["range", "hash"]
