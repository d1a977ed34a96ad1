"""Electrical measures and flags derived from a reading's raw ``e``, ``v`` and ``i`` columns."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthwatt.functions import ColumnLike, column

# Readings below this voltage or above this power are flagged. Values equal to a threshold are not.
LOW_VOLTAGE_V = 210.0
HIGH_POWER_W = 3000.0

WH_PER_KWH = 1000.0
# Extra decimal places kept when pre-rounding. Digits beyond these are treated as floating-point noise.
_PRE_ROUND_SCALE = 6


def is_finite(value: ColumnLike) -> Column:
    """Check whether a value is neither NaN nor infinite. Return null for null input."""
    return F.abs(value) < math.inf


def is_positive(value: ColumnLike) -> Column:
    """Check whether a value is finite and positive. In Spark, a plain ``> 0`` is also true for NaN."""
    return (column(value) > 0) & (column(value) < math.inf)


def finite_or_null(value: ColumnLike) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), column(value))


def zero_if_null(value: ColumnLike) -> Column:
    """Replace null with 0, leaving NaN unchanged."""
    return F.coalesce(value, F.lit(0))


def round_total(total: ColumnLike, scale: int) -> Column:
    """Round a floating-point sum half up, pre-rounding so that summation order does not affect ties."""
    return F.round(F.round(total, scale + _PRE_ROUND_SCALE), scale)


def power_w() -> Column:
    """Return signed power in watts, treating null voltage or current as 0."""
    return zero_if_null("v") * zero_if_null("i")


def has_voltage_and_current() -> Column:
    """Check whether the device reported both voltage and current."""
    return F.col("v").isNotNull() & F.col("i").isNotNull()


def is_low_voltage() -> Column:
    """Check whether voltage is below the threshold. Return false for null and NaN."""
    return F.col("v").isNotNull() & (F.col("v") < LOW_VOLTAGE_V)


def is_high_power() -> Column:
    """Check whether absolute power exceeds the threshold. Return true for NaN."""
    return F.abs(power_w()) > HIGH_POWER_W


def net_wh() -> Column:
    """Return signed energy, replacing null and non-finite values with 0 so it is safe to sum."""
    return zero_if_null(finite_or_null("e"))


def absolute_energy_wh() -> Column:
    """Return the absolute energy, whether consumed or exported."""
    return F.abs(net_wh())


def consumed_energy_wh() -> Column:
    """Return the energy consumed by the unit."""
    return F.greatest(F.lit(0.0), net_wh())


def exported_energy_wh() -> Column:
    """Return the energy exported by the unit, as a positive number."""
    return F.greatest(F.lit(0.0), -net_wh())
