"""Tests for rerunning jobs after their input changes, and for different jobs writing to the same target."""

from datetime import date
from itertools import permutations

import pytest

from hearthwatt import model
from hearthwatt.plans import (
    anomalies,
    billing,
    point_upkeep,
    points,
    removals,
    telemetry,
)
from hearthwatt.plans.audits import stored_table_audit
from hearthwatt.sources.warehouse import Warehouse
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_results_equal, to_sorted_rows, run_sql
from tests.support.fleet import drafts, reports, write_fleet
from tests.support.statements import get_reference_sql
from tests.support.tables import (
    create_df,
    parse_utc,
    to_epoch_ms,
    readings,
    write_tables,
)


@pytest.mark.parametrize(
    "job",
    [
        anomalies.anomaly_log_load,
        anomalies.solar_anomalies,
        billing.bill_pricing_load,
        point_upkeep.points_compact_retain,
        point_upkeep.points_replay_merge,
        telemetry.telemetry_rejects,
    ],
    ids=lambda job: job.__name__,
)
def test_rerun_with_new_late_and_updated_rows_matches_full_load(
    spark, tmp_path, target, job
):
    tables = generate_edge_case_tables(seed=4)
    feeds = (model.READINGS, model.TOPIC_RECORDS, model.ANOMALY_LOG, model.BILL_DRAFTS)
    for table in feeds[2:]:
        tables[table].sort(key=lambda row: row[table.id_column])
    second_batch = {feed: tables[feed][len(tables[feed]) // 2 :] for feed in feeds}
    first_batch = {feed: tables[feed][: len(tables[feed]) // 2] for feed in feeds}
    job(spark, write_tables(tmp_path / "source", tables | first_batch), target)
    source = write_tables(tmp_path / "source", second_batch)
    assert_results_equal(
        job(spark, source, target), run_sql(source, get_reference_sql(job))
    )


def test_late_and_revised_readings_update_daily_totals(spark, tmp_path, target):
    def ingest_and_get_totals(reading_id, hour, wh):
        batch = readings(
            {"tm": to_epoch_ms(f"2023-09-01 {hour}:00"), "e": wh}, start=reading_id
        )
        source = write_tables(tmp_path / "source", {model.READINGS: batch})
        return to_sorted_rows(
            point_upkeep.points_compact_retain(spark, source, target).drop("day")
        )

    assert ingest_and_get_totals(1, 10, 500.0) == [("daily", 1, 1, 0.5)]
    assert ingest_and_get_totals(2, 11, 250.0) == [("daily", 1, 2, 0.75)]
    assert ingest_and_get_totals(3, 10, 1_000.0) == [("daily", 1, 2, 1.25)]


def test_hourly_rollup_refresh_applies_revision_to_old_hour(spark, tmp_path, target):
    old_reading = {
        "tm": to_epoch_ms("2023-09-01"),
        "received_at": parse_utc("2023-09-01"),
    }
    for batch in (
        readings(old_reading, {}),
        readings({"tm": old_reading["tm"], "e": 900.0}, start=3),
    ):
        source = write_tables(tmp_path / "source", {model.READINGS: batch})
        hourly_df = point_upkeep.device_hourly_rollup(spark, source, target)
    assert to_sorted_rows(hourly_df.select("hour_ms", "points", "drawn_kwh")) == [
        (old_reading["tm"], 1, 0.9),
        (to_epoch_ms("2024-02-01"), 1, 0.1),
    ]


def test_revised_reading_replaces_its_anomaly_and_preserves_other_ids(
    spark, tmp_path, target
):
    def ingest_and_get_anomalies(batch):
        source = write_tables(tmp_path / "source", {model.READINGS: batch})
        anomalies_df = anomalies.anomalies_from_readings(spark, source, target)
        return to_sorted_rows(
            anomalies_df.select("reading_id", "severity", "anomaly_id")
        )

    first = ingest_and_get_anomalies(
        readings({"v": 200.0}, {"id_disp": "E", "v": None})
    )
    second = ingest_and_get_anomalies(readings({"v": 205.0}, start=3))
    assert [row[:2] for row in first + second] == [(1, 4), (2, 3), (2, 3), (3, 2)]
    assert second[0] == first[1] and second[1][2] not in (first[0][2], first[1][2])


def test_late_readings_downgrade_then_clear_battery_drain_anomaly(
    spark, tmp_path, target
):
    def ingest_and_get_anomalies(reading_id, wh):
        batch = readings(
            {"id_disp": "B", "e": wh, "tm": to_epoch_ms("2031-05-01") + reading_id},
            start=reading_id,
        )
        anomalies.solar_anomalies(
            spark, write_tables(tmp_path / "source", {model.READINGS: batch}), target
        )
        return to_sorted_rows(
            Warehouse(spark, target)
            .read(model.ANOMALIES)
            .select("anomaly_id", "severity")
        )

    write_fleet(tmp_path / "source", {})
    ((anomaly_id, severity),) = ingest_and_get_anomalies(1, -950.0)
    assert severity == 5
    assert ingest_and_get_anomalies(2, 300.0) == [(anomaly_id, 2)]
    assert ingest_and_get_anomalies(3, 600.0) == []


@pytest.mark.parametrize(
    "jobs", [*permutations([anomalies.solar_anomalies, anomalies.anomaly_log_load])]
)
def test_detected_and_reported_anomalies_do_not_overwrite_each_other(
    spark, tmp_path, target, jobs
):
    report_rows = reports({"device_id": None, "anomaly_type": "battery_drain"})
    report_rows += reports(*({"anomaly_type": str(n)} for n in range(17_000)), start=2)
    extra_tables = {
        model.READINGS: readings({"id_disp": "B", "e": -950.0}),
        model.ANOMALY_LOG: report_rows,
    }
    source = write_fleet(tmp_path / "source", extra_tables)
    counts = {job.__name__: job(spark, source, target).count() for job in jobs}
    assert counts == {"solar_anomalies": 1, "anomaly_log_load": 17_001}


@pytest.mark.parametrize(
    "jobs",
    [*permutations([billing.energy_bills_from_readings, billing.bill_pricing_load])],
)
def test_computed_and_draft_bills_do_not_overwrite_each_other(
    spark, tmp_path, target, jobs
):
    draft_rows = drafts(*({"days": (-day, 30)} for day in range(17_000)))
    source = write_fleet(tmp_path / "source", {model.BILL_DRAFTS: draft_rows})
    counts = {job.__name__: job(spark, source, target).count() for job in jobs}
    assert counts == {"energy_bills_from_readings": 12, "bill_pricing_load": 17_000}
    assert (
        Warehouse(spark, target)
        .read(model.ENERGY_BILLS)
        .select("bill_id")
        .distinct()
        .count()
        == 17_012
    )


def test_drafts_of_previously_deleted_home_do_not_block_tariff_deletion(
    spark, tmp_path, target
):
    write_fleet(
        tmp_path / "source",
        {model.BILL_DRAFTS: drafts({"home_id": "K", "tariff_id": 2})},
    )
    for request in (
        {"request_id": 1, "home_id": "K"},
        {"request_id": 2, "tariff_id": 2},
    ):
        source = write_tables(tmp_path / "source", {model.REMOVAL_REQUESTS: [request]})
        result_df = removals.delete_restrict(spark, source, target)
    assert to_sorted_rows(result_df) == [
        ("homes", "K", "absent", 0),
        ("tariffs", "2", "deleted", 0),
    ]


def test_report_for_previously_deleted_device_is_kept_with_null_device_id(
    spark, tmp_path, target
):
    write_fleet(
        tmp_path / "source",
        {model.REMOVAL_REQUESTS: [{"request_id": 1, "device_id": "D"}]},
    )
    for batch in (reports({}), reports({}, {"device_id": "E"}, start=2)):
        result_df = removals.delete_set_null(
            spark, write_tables(tmp_path / "source", {model.ANOMALY_LOG: batch}), target
        )
    references = to_sorted_rows(result_df.select("anomaly_id", "device_id", "detached"))
    assert references == [(1, None, True), (2, None, True), (3, "E", False)]


def test_audit_reports_constraint_violations_in_stored_rows(spark, target):
    with Warehouse(spark, target).transaction() as tx:
        tx.append(
            model.HOMES,
            create_df(spark, model.HOMES, [{"home_id": "H", "tariff_id": 1}]),
        )
        tx.append(
            model.ANOMALIES,
            create_df(spark, model.ANOMALIES, reports({"severity": 9}) * 2),
        )
        tx.append(
            model.ENERGY_BILLS,
            create_df(spark, model.ENERGY_BILLS, drafts({"days": (5, 5)})),
        )
    assert to_sorted_rows(stored_table_audit(spark, target).drop("row_id")) == [
        ("anomalies", "foreign_key", "device_id"),
        ("anomalies", "primary_key", "anomaly_id"),
        ("anomalies", "severity_range", "9"),
        ("energy_bills", "foreign_key", "tariff_id"),
        ("energy_bills", "not_null", "total_cost"),
        ("energy_bills", "period_order", "0"),
    ]
