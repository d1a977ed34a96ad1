"""A synthetic registry small enough to calculate expected results by hand."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta
from pathlib import Path

from hearthwatt import model
from hearthwatt.sources.table import Table
from tests.support.tables import Rows, parse_utc, write_tables

# Home H pays 1.00 per kWh and has two devices, a generator with one shade, and a battery. Home K has no equipment.
_TABLES = {
    model.TARIFFS: [
        {"tariff_id": 1, "tariff_name": "flat_rate", "price_per_kwh": 1.0},
        {"tariff_id": 2, "tariff_name": "peak", "price_per_kwh": 0.25},
    ],
    model.HOMES: [{"home_id": "H", "tariff_id": 1}, {"home_id": "K", "tariff_id": 2}],
    model.DEVICES: [
        {"device_id": "D", "home_id": "H", "device_type": "nevera", "max_power": 300.0},
        {
            "device_id": "E",
            "home_id": "H",
            "device_type": "horno",
            "max_power": 2_000.0,
        },
    ],
    model.GENERATORS: [{"generator_id": "G", "home_id": "H", "max_power": 1_000.0}],
    model.BATTERIES: [{"battery_id": "B", "home_id": "H", "capacity": 1_000.0}],
    model.GENERATOR_SHADES: [
        {"shade_id": 1, "generator_id": "G", "shade_index": 1, "shade_label": "muro"}
    ],
    **dict.fromkeys(
        [model.READINGS, model.TOPIC_RECORDS, model.ANOMALY_LOG, model.BILL_DRAFTS], ()
    ),
    model.REMOVAL_REQUESTS: (),
}


def write_fleet(source_dir: Path, extra_rows: Mapping[Table, Rows]) -> str:
    """Write the registry and empty feed tables with ``extra_rows`` appended, and return the source path."""
    return write_tables(
        source_dir,
        {table: [*rows, *extra_rows.get(table, ())] for table, rows in _TABLES.items()},
    )


def reports(*overrides: Mapping[str, object], start: int = 1) -> list[dict]:
    """Build one fault report per override, with consecutive ids. Defaults to a valid report for device D."""
    defaults = {
        "home_id": "H",
        "device_id": "D",
        "anomaly_type": "voltage_drop",
        "detected_at": parse_utc("2024-02-01"),
    }
    return [
        {"anomaly_id": anomaly_id, **defaults, **override}
        for anomaly_id, override in enumerate(overrides, start)
    ]


def drafts(*overrides: Mapping[str, object], start: int = 1) -> list[dict]:
    """Build valid bill drafts for home H with consecutive ids, then apply overrides. ``days`` is the period as day offsets from 2024-01-16."""
    rows = []
    for bill_id, override in enumerate(overrides, start):
        period_start, period_end = (
            date(2024, 1, 16) + timedelta(days=day)
            for day in override.get("days", (0, 30))
        )
        defaults = {"home_id": "H", "tariff_id": 1, "total_consumption_kwh": 10.0}
        rows.append(
            {
                "bill_id": bill_id,
                "billing_period_start": period_start,
                "billing_period_end": period_end,
                **defaults,
                **override,
            }
        )
    return rows
