"""The data model: telemetry, the registry of homes and equipment, and their foreign key constraints.

Telemetry keeps the Spanish field names that devices send: ``hogar`` is the home, ``tipo_disp`` the device
type and ``id_disp`` the device. ``e`` is energy in Wh, ``pmax`` peak power in W, ``v`` volts, ``i``
amperes and ``tm`` the device timestamp in epoch milliseconds.
"""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum

from hearthwatt.sources.table import Table

RECORD_KEY = ("topic", "partition_no", "msg_offset")
ARRIVAL_ORDER = ("arrived_at", *RECORD_KEY)
ARRIVAL_DDL = "topic string, partition_no int, msg_offset bigint, arrived_at timestamp"

DEVICE_KEY = ("hogar", "id_disp")
SERIES_KEY = ("hogar", "tipo_disp", "id_disp")
POINT_KEY = (*SERIES_KEY, "tm")
MEASURES = ("e", "pmax", "v", "i")
READING_FIELDS = (*SERIES_KEY, *MEASURES, "tm")
SERIES_DDL = "hogar string, tipo_disp string, id_disp string"
READING_DDL = f"{SERIES_DDL}, e double, pmax double, v double, i double, tm bigint"

# The measurement name for points in a time-series store, and the tag value for a missing type.
MEASUREMENT = "electricidad"
UNKNOWN = "unknown"

# The standard tariffs: name, price per kWh and description. Assigned to new homes round-robin, in this order.
STANDARD_TARIFFS = (
    ("flat_rate", 0.18, "Fixed price all day"),
    ("off_peak", 0.12, "Cheaper tariff for low-demand hours"),
    ("peak", 0.25, "Higher tariff for peak-demand hours"),
)

# The valid anomaly types and severity range.
ANOMALY_TYPES = (
    "power_spike",
    "low_generation",
    "battery_drain",
    "device_failure",
    "voltage_drop",
)
MIN_SEVERITY, MAX_SEVERITY = 1, 5

TOPIC_RECORDS = Table(
    "topic_records", f"{ARRIVAL_DDL}, msg_key string, payload binary", RECORD_KEY
)
READINGS = Table(
    "readings",
    f"reading_id bigint, {READING_DDL}, received_at timestamp",
    ("reading_id",),
)

# The fields of a point.
FLOAT_FIELDS = (
    "energy_wh",
    "energy_kwh",
    "power_calc",
    "pmax",
    "voltage",
    "current",
    "abs_power",
    "energy_abs_kwh",
)
FLAG_FIELDS = ("has_measurements", "low_voltage_flag", "high_power_flag")
# Versions from the topics have arrival metadata. Archived ones only have a reading_id, so they take lower precedence.
POINTS = Table(
    "points",
    ", ".join(
        [
            f"measurement string, {SERIES_DDL}, tm bigint",
            *(f"{name} double" for name in FLOAT_FIELDS),
            *(f"{name} int" for name in FLAG_FIELDS),
            f"{ARRIVAL_DDL}, reading_id bigint",
        ]
    ),
    key=POINT_KEY,
    time="tm",
    days_per_folder=1,
    version=(*ARRIVAL_ORDER, "reading_id"),
)

TARIFFS = Table(
    "tariffs",
    "tariff_id bigint, tariff_name string, price_per_kwh double, description string",
    key=("tariff_name",),
    serial="tariff_id",
)
HOMES = Table("homes", "home_id string, tariff_id bigint", ("home_id",))
DEVICES = Table(
    "devices",
    "device_id string, home_id string, device_type string, max_power double",
    ("device_id",),
)
GENERATORS = Table(
    "generators",
    "generator_id string, home_id string, max_power double",
    ("generator_id",),
)
BATTERIES = Table(
    "batteries", "battery_id string, home_id string, capacity double", ("battery_id",)
)
GENERATOR_SHADES = Table(
    "generator_shades",
    "shade_id bigint, generator_id string, shade_index int, shade_label string",
    key=("generator_id", "shade_index"),
    serial="shade_id",
)

# Anomalies and bills have an ``origin``. Reported rows supply their own ids, so computed rows use a higher id range.
FILED = "filed"
FROM_READINGS = "readings"
FROM_SOLAR_DAYS = "solar_days"
MAX_REPORTED_ID = 10**15
ANOMALY_KEY = ("home_id", "device_id", "detected_at", "anomaly_type")
BILL_KEY = ("home_id", "billing_period_start")
_ANOMALY_DDL = (
    "anomaly_id bigint, home_id string, device_id string, detected_at timestamp, anomaly_type string, "
    "description string, severity int, resolved boolean"
)
ANOMALIES = Table(
    "anomalies",
    f"{_ANOMALY_DDL}, origin string",
    key=(*ANOMALY_KEY, "origin"),
    serial="anomaly_id",
    serials_above=MAX_REPORTED_ID,
)
ENERGY_BILLS = Table(
    "energy_bills",
    "bill_id bigint, home_id string, tariff_id bigint, billing_period_start date, billing_period_end date, "
    "total_consumption_kwh double, generation_kwh double, grid_import_kwh double, grid_export_kwh double, "
    "total_cost double, origin string",
    key=(*BILL_KEY, "origin"),
    serial="bill_id",
    serials_above=MAX_REPORTED_ID,
)
REGISTRY_TABLES = (TARIFFS, HOMES, DEVICES, GENERATORS, BATTERIES, GENERATOR_SHADES)
CONTEXT_TABLES = (*REGISTRY_TABLES, ANOMALIES, ENERGY_BILLS)

# Staging tables: unvalidated input for the context tables.
ANOMALY_LOG = Table("anomaly_log", _ANOMALY_DDL, ("anomaly_id",))
BILL_DRAFTS = Table(
    "bill_drafts",
    "bill_id bigint, home_id string, tariff_id bigint, billing_period_start date, billing_period_end date, "
    "total_consumption_kwh double, generation_kwh double, grid_export_kwh double",
    key=("bill_id",),
)
REMOVAL_REQUESTS = Table(
    "removal_requests",
    "request_id bigint, requested_at timestamp, home_id string, device_id string, generator_id string, "
    "battery_id string, tariff_id bigint",
    key=("request_id",),
)


class OnDelete(Enum):
    """The referential action to apply when a parent row is deleted."""

    RESTRICT = "the parent stays"
    CASCADE = "they go too"
    SET_NULL = "they stay, without a parent"


@dataclass(frozen=True)
class ForeignKey:
    """A column of ``child`` that references a row of ``parent``."""

    child: Table
    parent: Table
    on_delete: OnDelete

    @property
    def column(self) -> str:
        """The foreign key column, which has the same name as the parent's id column."""
        return self.parent.id_column


# Anomalies and bills have the same foreign keys in their staging and target tables.
FOREIGN_KEYS = (
    ForeignKey(HOMES, TARIFFS, OnDelete.RESTRICT),
    *(
        ForeignKey(equipment, HOMES, OnDelete.RESTRICT)
        for equipment in (DEVICES, GENERATORS, BATTERIES)
    ),
    ForeignKey(GENERATOR_SHADES, GENERATORS, OnDelete.CASCADE),
    *(
        ForeignKey(anomalies, HOMES, OnDelete.CASCADE)
        for anomalies in (ANOMALY_LOG, ANOMALIES)
    ),
    *(
        ForeignKey(anomalies, DEVICES, OnDelete.SET_NULL)
        for anomalies in (ANOMALY_LOG, ANOMALIES)
    ),
    *(
        ForeignKey(bills, HOMES, OnDelete.CASCADE)
        for bills in (BILL_DRAFTS, ENERGY_BILLS)
    ),
    *(
        ForeignKey(bills, TARIFFS, OnDelete.RESTRICT)
        for bills in (BILL_DRAFTS, ENERGY_BILLS)
    ),
)
