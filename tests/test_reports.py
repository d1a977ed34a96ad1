"""Tests for each report, using small synthetic inputs and hand-calculated expected results."""

import math
from datetime import date

import pytest

from hearthwatt.model import (
    ANOMALY_LOG,
    BATTERIES,
    BILL_DRAFTS,
    GENERATORS,
    READINGS,
    TOPIC_RECORDS,
)
from hearthwatt.plans import (
    anomalies,
    audits,
    config,
    energy,
    feed_health,
    points,
    registry,
    solar,
    supply,
    telemetry,
)
from hearthwatt.streaming import alerts, devices, homes
from tests.support.compare import assert_rows_equal, to_sorted_rows
from tests.support.fleet import drafts, reports, write_fleet
from tests.support.tables import from_epoch_ms, parse_utc, to_epoch_ms, readings

DAY = date(2024, 2, 1)
MIDNIGHT = parse_utc("2024-02-01")
START = to_epoch_ms("2024-02-01")
MINUTE, HOUR = 60_000, 3_600_000


@pytest.fixture
def check(spark, tmp_path_factory):
    """Run a job on the test fleet plus ``extra_rows`` and check its output, ignoring ``ignore_columns``."""

    def run_and_compare(job, extra_rows, expected, ignore_columns=()):
        result_df = job(
            spark, write_fleet(tmp_path_factory.mktemp("fleet"), extra_rows)
        )
        assert_rows_equal(to_sorted_rows(result_df.drop(*ignore_columns)), expected)

    return run_and_compare


def load(device_id, watts=300, device_type="nevera"):
    return {"id": device_id, "tipo": device_type, "pot_max": watts}


def generator(generator_id):
    return {"presente": True, "id": generator_id, "pot_max": 900}


def build_message(*entries):
    return {"info": True, "hogares": list(entries)}


def test_incidents_match_device_level_and_home_level_reports(check):
    reading_rows = readings(
        {"v": 208.0},
        {"v": 200.0, "tm": START + 59 * MINUTE},
        {"id_disp": "E", "v": 208.0},
    )
    incident_d = ("H", "D", "voltage_drop", START, START + 59 * MINUTE, 2, 4)
    incident_e = ("H", "E", "voltage_drop", START, START, 1, 1)
    report_rows = reports(
        {}, {"detected_at": parse_utc("2024-02-03")}, {"anomaly_type": "power_spike"}
    )
    check(
        anomalies.anomaly_incidents,
        {READINGS: reading_rows, ANOMALY_LOG: report_rows},
        [(*incident_d, 1), (*incident_e, 0)],
    )
    report_rows += reports(
        {"device_id": None, "detected_at": parse_utc("2024-02-02 23:59")}, start=9
    )
    check(
        anomalies.anomaly_incidents,
        {READINGS: reading_rows, ANOMALY_LOG: report_rows},
        [(*incident_d, 2), (*incident_e, 1)],
    )


def test_backlog_counts_unresolved_reports(check):
    report_rows = reports(
        {"resolved": True, "severity": 5}, {"severity": 9}, {"severity": 2}
    )
    report_rows += reports({"home_id": "K", "resolved": True}, start=4)
    check(
        anomalies.anomaly_backlog,
        {ANOMALY_LOG: report_rows * 2},
        [("H", "voltage_drop", 3, 2, 2, 2, MIDNIGHT)],
    )


def test_report_joins_latest_reading_within_previous_24_hours(check):
    reading_rows = readings(
        {"tm": START - 24 * HOUR},
        {"tm": START + 1},
        {"id_disp": "E", "tm": START - 24 * HOUR - 1},
    )
    expected = [
        (1, "H", "D", 1, 24 * HOUR, 230.0, 1.0),
        (2, "H", "E", None, None, None, None),
    ]
    check(
        anomalies.anomaly_last_reading,
        {READINGS: reading_rows, ANOMALY_LOG: reports({}, {"device_id": "E"})},
        expected,
    )


def test_audits_detect_constraint_violations(check):
    report_rows = reports(
        {"home_id": "K"},
        {"device_id": "G", "severity": 6},
        {"home_id": None, "anomaly_type": "Fire"},
    )
    draft_rows = drafts({"tariff_id": 7}, {"days": (0, -2), "tariff_id": None})
    inputs = {ANOMALY_LOG: [*report_rows, report_rows[0]], BILL_DRAFTS: draft_rows}
    check(
        audits.not_null_violations,
        inputs,
        [("anomaly_log", 3, "home_id"), ("bill_drafts", 2, "tariff_id")],
    )
    violations = [
        ("anomaly_log", 2, "severity_range", "6"),
        ("anomaly_log", 3, "anomaly_type", "Fire"),
    ]
    check(
        audits.check_violations,
        inputs,
        [*violations, ("bill_drafts", 2, "period_order", "-2")],
    )
    duplicates = [
        ("anomaly_log", "primary_key", 1, 1, 2),
        ("bill_drafts", "natural_key", 1, 2, 2),
    ]
    check(audits.unique_violations, inputs, duplicates)
    check(
        audits.fk_orphans,
        inputs,
        [
            ("anomaly_log", "device_id", "2", "G"),
            ("bill_drafts", "tariff_id", "1", "7"),
        ],
    )
    mismatches = [
        (1, "K", "D", "other_home", "H"),
        (2, "H", "G", "unknown_device", None),
    ]
    check(audits.anomaly_device_mismatch, inputs, mismatches)


def test_audit_flags_batteries_without_generator(check):
    inputs = {
        BATTERIES: [
            {"battery_id": f"B{home}", "home_id": home, "capacity": 5.0}
            for home in "KX"
        ]
    }
    check(
        audits.battery_without_generator,
        inputs,
        [("BK", "K", 5.0, True), ("BX", "X", 5.0, False)],
    )


def test_detects_daily_consumption_outliers_against_history(check):
    reading_rows = readings(
        *(
            {"tm": START + 24 * HOUR * day, "e": kwh * 1e3}
            for day, kwh in enumerate((1, 3, 1, 3, 2, 6))
        )
    )
    check(
        energy.consumption_outliers,
        {READINGS: reading_rows},
        [("H", date(2024, 2, 6), 6.0, 5, 2.0, 4.0)],
    )


def test_subtotals_count_distinct_homes(spark, tmp_path):
    source = write_fleet(
        tmp_path,
        {READINGS: readings({}, {"tipo_disp": "horno", "e": -400.0}, {"hogar": "X"})},
    )
    assert_rows_equal(
        to_sorted_rows(
            energy.fleet_energy_subtotals(spark, source).filter("grouping_level >= 5")
        ),
        [
            (5, None, "flat_rate", None, 2, 1, 0.5),
            (5, None, "unknown", None, 1, 1, 0.1),
            (6, None, None, "horno", 1, 1, 0.4),
            (6, None, None, "nevera", 2, 2, 0.2),
            (7, None, None, None, 3, 2, 0.6),
        ],
    )


def test_generation_offsets_consumption_only_within_same_hour(check):
    reading_rows = readings(
        {},
        {"id_disp": "G", "e": -300.0},
        {"tm": START + HOUR, "e": 500.0},
        {"id_disp": "B"},
    )
    check(
        energy.home_daily_balance,
        {READINGS: reading_rows},
        [("H", DAY, 0.6, 0.3, 0.1, 0.5, 0.2)],
    )


def test_resample_forward_fills_for_less_than_one_hour(check):
    reading_rows = readings({}, {"tm": START + 130 * MINUTE, "i": -2.0})
    grid = [(0, 230.0, 0), (30, 230.0, 30), (150, -460.0, 20), (180, -460.0, 50)]
    expected = [
        ("H", "D", START + minute * MINUTE, watts, 230.0, age * MINUTE)
        for minute, watts, age in grid
    ]
    check(energy.power_resample, {READINGS: reading_rows}, expected)


def test_feed_health_reports_clock_faults_ingest_lag_and_gaps(check):
    faulty_rows = readings(
        {"tm": START // 1_000},
        {"tm": START + 6 * MINUTE},
        {"tm": to_epoch_ms("2020-01-01")},
        {},
    )
    expected_faults = [
        ("H", "D", fault, 1, MIDNIGHT, MIDNIGHT)
        for fault in ("ahead", "behind", "in_seconds")
    ]
    check(feed_health.clock_faults, {READINGS: faulty_rows}, expected_faults)
    inputs = {
        READINGS: readings(
            *({"tm": START - lag} for lag in (HOUR, -5, 25 * HOUR, 74 * HOUR))
        )
    }
    check(feed_health.ingest_lag_daily, inputs, [(DAY, 4, 1, 2, 2, HOUR, 74 * HOUR)])
    check(
        feed_health.reporting_gaps,
        inputs,
        [("H", START - 74 * HOUR, START - 25 * HOUR, 49 * HOUR, 1)],
    )


def test_overwrites_compare_first_and_last_versions(check):
    reading_rows = readings(
        {"e": None}, {"e": 7.0}, {"e": 0.0}, {"tm": 5}, {"tm": 5, "v": 231.0}, {"tm": 6}
    )
    expected = [(5, 2, 4, 5, 100.0, 100.0, True), (START, 3, 1, 3, 0.0, 0.0, False)]
    check(
        points.point_overwrites,
        {READINGS: reading_rows * 2},
        expected,
        ("hogar", "tipo_disp", "id_disp"),
    )


def test_derived_telemetry_preserves_raw_columns(check):
    raw_values = (1, "H", "nevera", "D", -500.0, None, 200.0, -16.0, START)
    reading_rows = readings(
        {"e": -500.0, "pmax": None, "v": 200.0, "i": -16.0}, {"tm": None}
    )
    expected = (
        *raw_values,
        -500.0,
        200.0,
        -16.0,
        0.0,
        -3_200.0,
        -0.5,
        3_200.0,
        0.5,
        1,
        1,
        1,
    )
    check(telemetry.telemetry_derived, {READINGS: reading_rows}, [expected])


def test_reconciles_senders_with_registry(check):
    stale_tm = to_epoch_ms("2024-01-16") - 1
    inputs = readings(
        {},
        {"id_disp": "G", "tm": stale_tm},
        {"hogar": "K"},
        {"hogar": "h ", "id_disp": "e"},
    )
    inputs = {READINGS: inputs + readings({"id_disp": "X"}, start=5)}
    never_reported = [
        ("battery", "B", "H", None, "never"),
        ("device", "E", "H", None, "never"),
    ]
    check(
        registry.silent_devices,
        inputs,
        [*never_reported, ("generator", "G", "H", stale_tm, "silent")],
    )
    unregistered = [
        ("H", "X", "unknown_device"),
        ("K", "D", "other_home"),
        ("h ", "e", "unknown_home"),
    ]
    check(
        registry.unregistered_devices,
        inputs,
        [(*sender, 1, START, START) for sender in unregistered],
    )
    check(registry.sender_id_repairs, inputs, [("h ", "e", 1, "device", "H", "E")])
    enriched = [
        (1, "load", "nevera", 300.0, "flat_rate", 0.1),
        (2, "generator", None, 1_000.0, "flat_rate", None),
        (3, "unregistered", None, None, "peak", 0.025),
        (4, "unregistered", None, None, None, None),
        (5, "unregistered", None, None, "flat_rate", 0.1),
    ]
    check(
        registry.points_enriched,
        inputs,
        enriched,
        ("hogar", "id_disp", "tm", "energy_abs_kwh"),
    )


def test_battery_charge_is_clamped_and_net_drain_is_reported(check):
    energies = enumerate((800, -1_500, 50))
    inputs = {
        READINGS: readings(
            *({"id_disp": "B", "tm": START + n, "e": wh} for n, wh in energies)
        )
    }
    expected_charges = [
        (1, "B", START, 1_000.0),
        (2, "B", START + 1, 0.0),
        (3, "B", START + 2, 50.0),
    ]
    check(solar.battery_state_of_charge, inputs, expected_charges)
    check(solar.battery_drain_days, inputs, [("B", DAY, "H", 850.0, 1_500.0, 650.0)])


def test_generator_yield_is_grouped_by_shade_and_compared_with_fleet(check):
    inputs = {
        GENERATORS: [
            {"generator_id": home, "home_id": home, "max_power": 100.0} for home in "XY"
        ],
        READINGS: readings(
            *(
                {"hogar": h, "id_disp": g, "e": -wh}
                for h, g, wh in zip("HXY", "GXY", (900, 200, 400))
            )
        ),
    }
    check(
        solar.generator_yield_by_shades,
        inputs,
        [(DAY, 0, 2, 2, 3.0), (DAY, 1, 1, 1, 0.9)],
    )
    check(solar.low_generation_days, inputs, [("G", DAY, "H", 0.9, 2.0)])


def test_sag_episode_ends_on_normal_voltage_or_gap_over_one_hour(check):
    volts_by_minute = {
        0: 200.0,
        60: 190.0,
        121: 205.0,
        122: 210.0,
        123: 209.0,
        124: math.nan,
        125: None,
        126: 230.0,
    }
    reading_rows = readings(
        *(
            {"tm": START + m * MINUTE, "v": v, "id_disp": "D" if m else "E"}
            for m, v in volts_by_minute.items()
        )
    )
    episodes = [
        (1, 0, 60, 2, 2, 190.0),
        (3, 121, 121, 1, 1, 205.0),
        (5, 123, 123, 1, 1, 209.0),
    ]
    expected = [
        (n, "H", START + start * MINUTE, START + end * MINUTE, *rest)
        for n, start, end, *rest in episodes
    ]
    check(supply.voltage_sag_episodes, {READINGS: reading_rows}, expected)
    check(
        supply.power_quality_daily,
        {READINGS: reading_rows},
        [("H", DAY, 8, 2, 4, 1, 1, 190.0, 207.0, 230.0)],
    )


def test_streams_handle_duplicate_updated_and_late_readings(check):
    inputs = readings(
        {"v": 200.0, "i": 3.0},
        {"v": 200.0, "i": 3.0},
        {"e": 300.0},
        {"tm": START - 3 * HOUR, "v": 100.0},
    )
    inputs = {
        READINGS: inputs + inputs[:1],
        ANOMALY_LOG: reports({}, {"detected_at": from_epoch_ms(START + HOUR + 1)}),
    }
    overloads = [
        (reading_id, "H", "D", "nevera", START, 600.0, 300.0, 2.0)
        for reading_id in (1, 2)
    ]
    check(alerts.stream_overload_alerts, inputs, overloads)
    confirmations = [
        (1, "H", "voltage_drop", 2, START, True),
        (2, "H", "voltage_drop", 0, None, False),
    ]
    check(alerts.stream_anomaly_confirmation, inputs, confirmations)
    deduplicated = [
        (START - 3 * HOUR, 100.0, 100.0),
        (START, 100.0, 200.0),
        (START, 300.0, 230.0),
    ]
    check(
        devices.stream_dedup,
        inputs,
        deduplicated,
        ("hogar", "tipo_disp", "id_disp", "pmax", "i"),
    )
    check(
        devices.stream_device_state,
        inputs,
        [("H", "D", "nevera", 3, START - 3 * HOUR, START, 230.0, 230.0)],
    )
    check(homes.stream_energy_by_home, inputs, [("H", date(2024, 1, 16), 2, 0.4, 0.0)])
    check(
        homes.stream_sliding_voltage,
        inputs,
        [("H", start, 3, 2, 200.0, 210.0) for start in (START - HOUR, START)],
    )
