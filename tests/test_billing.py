"""Test billing and bill review jobs against hand-calculated results."""

from datetime import date

from hearthwatt.model import BILL_DRAFTS, HOMES, READINGS, TARIFFS
from hearthwatt.plans import bill_review, billing
from hearthwatt.sources.warehouse import Warehouse
from tests.support.compare import assert_rows_equal, to_sorted_rows
from tests.support.fleet import drafts, write_fleet
from tests.support.tables import parse_utc, to_epoch_ms, readings

LAST_PERIOD = date(2024, 1, 16)
HIGH_PRICE_TARIFFS = {
    TARIFFS: [
        {"tariff_id": 8, "price_per_kwh": 1e7},
        {"tariff_id": 9, "price_per_kwh": 1e30},
    ],
    HOMES: [{"home_id": "dear", "tariff_id": 8}, {"home_id": "absurd", "tariff_id": 9}],
}


def test_drafts_use_decimal_half_up_rounding(spark, tmp_path):
    draft_rows = drafts(
        {"total_consumption_kwh": 1.005},
        {"total_consumption_kwh": 3.675, "generation_kwh": 1.0, "days": (30, 60)},
        {"total_consumption_kwh": 1.0, "generation_kwh": 4.0, "days": (60, 90)},
        {"home_id": "K", "total_consumption_kwh": 0.1, "generation_kwh": 4.0},
    )
    bills_df = billing.bill_pricing_load(
        spark, write_fleet(tmp_path, {BILL_DRAFTS: draft_rows})
    )
    assert to_sorted_rows(
        bills_df.select(
            "bill_id", "tariff_id", "generation_kwh", "grid_import_kwh", "total_cost"
        )
    ) == [
        (1, 1, 0.0, 1.01, 1.01),
        (2, 1, 1.0, 2.68, 2.68),
        (3, 1, 4.0, 0.0, 0.0),
        (4, 2, 0.0, 0.1, 0.03),
    ]


def test_billing_period_is_half_open_and_battery_readings_are_ignored(spark, tmp_path):
    start = to_epoch_ms("2024-01-16")
    end = to_epoch_ms("2024-02-15")
    wh_by_timestamp = {
        start - 1: 1_005.0,
        start: 2_000.0,
        end - 1: -4_000.0,
        end: 8_000.0,
    }
    reading_rows = readings(
        *({"tm": tm, "e": wh} for tm, wh in wh_by_timestamp.items()),
        *({"id_disp": unit_id, "e": -500.0} for unit_id in "GB"),
    )
    bills_df = billing.energy_bills_from_readings(
        spark, write_fleet(tmp_path, {READINGS: reading_rows})
    )
    assert bills_df.count() == 12
    assert to_sorted_rows(bills_df.filter("total_cost > 0")) == [
        ("H", 1, date(2023, 12, 17), LAST_PERIOD, 1.01, 0.0, 1.01, 0.0, 1.01),
        ("H", 1, LAST_PERIOD, date(2024, 2, 15), 6.0, 0.5, 5.5, 0.0, 5.5),
    ]


def test_leftover_cents_are_allocated_by_largest_remainder_then_lowest_id(
    spark, tmp_path
):
    # Home H: 9 cents split 1:1:1:2 gives 1.8, 1.8, 1.8 and 3.6. Home K: 0.24 kWh costs 6 cents, or 1.5 per device.
    overrides = [
        {"id_disp": device, "e": wh}
        for device, wh in zip("abcd", (18.0, 18.0, 18.0, 36.0))
    ]
    overrides += [{"hogar": "K", "id_disp": device, "e": 60.0} for device in "abZd"]
    shares_df = billing.device_cost_shares(
        spark, write_fleet(tmp_path, {READINGS: readings(*overrides)})
    )
    cents_by_device = {
        home + device: cents
        for home, device, cents in to_sorted_rows(
            shares_df.select("home_id", "id_disp", "cost_cents")
        )
    }
    assert cents_by_device == {
        "Ha": 2,
        "Hb": 2,
        "Hc": 2,
        "Hd": 3,
        "KZ": 2,
        "Ka": 2,
        "Kb": 1,
        "Kd": 1,
    }


def test_reports_tariff_revenue_and_solar_offset(spark, tmp_path):
    reading_rows = readings(
        {"e": 2_000.0}, {"id_disp": "G", "e": -5_000.0}, {"hogar": "K", "e": 2_000.0}
    )
    revenue_df = billing.tariff_revenue(
        spark, write_fleet(tmp_path, {READINGS: reading_rows})
    )
    assert to_sorted_rows(revenue_df.filter("consumption_kwh > 0")) == [
        (1, "flat_rate", LAST_PERIOD, 1, 0, 2.0, 0.0, 3.0, 0.0, 2.0, 0),
        (2, "peak", LAST_PERIOD, 1, 1, 2.0, 2.0, 0.0, 0.5, 0.0, 0),
    ]


def test_late_arriving_readings_produce_credit_or_debit(spark, tmp_path):
    late_arrival = {"received_at": parse_utc("2024-02-15")}
    reading_rows = readings(
        {"e": 9_000.0},
        {"e": 3_000.0},
        {"e": 1_000.0, **late_arrival},
        {"hogar": "K", "e": 4_000.0, **late_arrival},
    )
    assert to_sorted_rows(
        billing.bill_corrections(spark, write_fleet(tmp_path, {READINGS: reading_rows}))
    ) == [
        ("H", LAST_PERIOD, 3.0, 3.0, 1.0, 1.0, -2.0),
        ("K", LAST_PERIOD, 0.0, 0.0, 4.0, 1.0, 1.0),
    ]


def test_large_drafts_are_priced_and_overflowing_drafts_are_rejected(
    spark, tmp_path, target
):
    draft_rows = drafts(
        {"total_consumption_kwh": 1e16},
        {"home_id": "dear"},
        {"home_id": "absurd"},
        {"home_id": "K", "total_consumption_kwh": 1e300},
        {"generation_kwh": 1e300, "days": (30, 60)},
    )
    bills_df = billing.bill_pricing_load(
        spark,
        write_fleet(tmp_path, HIGH_PRICE_TARIFFS | {BILL_DRAFTS: draft_rows}),
        target,
    )
    assert to_sorted_rows(bills_df.select("bill_id", "total_cost")) == [
        (1, 1e16),
        (2, 1e8),
    ]
    rejected_df = Warehouse(spark, target).read(billing.REJECTED_DRAFTS)
    assert to_sorted_rows(rejected_df.select("bill_id", "reason")) == [
        (bill_id, "out_of_range") for bill_id in (3, 4, 5)
    ]


def test_overflowing_reading_is_never_billed_as_zero(spark, tmp_path, target):
    reading_rows = readings(
        {"e": 1e19},
        {"hogar": "K", "e": 1e300},
        {"hogar": "K", "id_disp": "E"},
        {"hogar": "dear"},
    )
    source = write_fleet(tmp_path, HIGH_PRICE_TARIFFS | {READINGS: reading_rows})
    bills_df = billing.energy_bills_from_readings(spark, source, target).filter(
        f"billing_period_start = '{LAST_PERIOD}'"
    )
    assert to_sorted_rows(bills_df.select("home_id", "total_cost")) == [
        ("H", 1e16),
        ("dear", 1e6),
    ]
    rejected_counts_df = (
        Warehouse(spark, target)
        .read(billing.REJECTED_BILLS)
        .groupBy("home_id", "reason")
        .count()
    )
    assert to_sorted_rows(rejected_counts_df) == [
        ("K", "out_of_range", 1),
        ("absurd", "out_of_range", 6),
    ]
    assert (
        billing.tariff_revenue(spark, source).filter("unbillable_homes = 1").count()
        == 7
    )
    assert to_sorted_rows(
        billing.bill_corrections(spark, source).select("home_id", "correction")
    ) == [("K", None)]
    shares_df = (
        billing.device_cost_shares(spark, source)
        .filter("home_id <> 'H'")
        .select("home_id", "cost_cents")
    )
    assert to_sorted_rows(shares_df) == [("K", None), ("K", None), ("dear", 10**8)]


def test_detects_billing_period_overlaps_and_gaps(spark, tmp_path):
    periods = [(0, 30), (0, 30), (25, 40), (40, 50), (53, 60), (70, 65)]
    source = write_fleet(
        tmp_path, {BILL_DRAFTS: drafts(*({"days": days} for days in periods)) * 2}
    )
    assert to_sorted_rows(bill_review.bill_period_overlaps(spark, source)) == [
        (1, 2, "H", LAST_PERIOD, 30, True),
        (1, 3, "H", date(2024, 2, 10), 5, False),
        (2, 3, "H", date(2024, 2, 10), 5, False),
    ]
    assert to_sorted_rows(bill_review.unbilled_periods(spark, source)) == [
        ("H", date(2024, 3, 6), date(2024, 3, 9), 3)
    ]


def test_reconciles_draft_with_metered_consumption_in_its_period(spark, tmp_path):
    reading_rows = readings(
        {},
        {"e": 500.0},
        {"tm": to_epoch_ms("2024-02-14")},
        {"tm": to_epoch_ms("2024-02-15")},
        {"id_disp": "G"},
    )
    source = write_fleet(
        tmp_path, {READINGS: reading_rows, BILL_DRAFTS: drafts({}, {"home_id": "K"})}
    )
    expected = [(1, "H", 30, 2, 2, 0.6, 9.4), (2, "K", 30, 0, 0, 0.0, 10.0)]
    assert_rows_equal(
        to_sorted_rows(bill_review.bill_reconciliation(spark, source)), expected
    )
