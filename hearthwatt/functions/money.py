"""Decimal arithmetic for billing, so that totals do not depend on summation order.

Doubles are converted using their shortest decimal representation (1.005 stays 1.005), and all rounding
is half up. Non-finite values become null, as do values too large to price exactly with 38-digit precision:
at least 10^18 kWh or 10^16 per kWh. Callers reject these rows as ``OUT_OF_RANGE``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthwatt.functions import ColumnLike, column

OUT_OF_RANGE = "out_of_range"


def billable_kwh(energy_wh: ColumnLike) -> Column:
    """Return a reading's absolute energy in kWh, to 6 decimal places."""
    return F.abs(energy_wh).try_cast("decimal(24,3)") * F.lit(Decimal("0.001"))


def to_decimal_kwh(kwh: ColumnLike) -> Column:
    """Cast a meter total to decimal at full precision."""
    return column(kwh).try_cast("decimal(37,19)")


def to_decimal_price(price: ColumnLike) -> Column:
    """Cast a price per kWh to decimal at full precision."""
    return column(price).try_cast("decimal(33,17)")


def compute_excess_kwh(kwh: ColumnLike, baseline_kwh: ColumnLike) -> Column:
    """Return the decimal ``kwh - baseline_kwh``, clamped at 0 and rounded to 2 places, or null if either is null."""
    difference = column(kwh) - column(baseline_kwh)
    return F.round(F.when(difference < 0, 0).otherwise(difference), 2)


def cost(kwh: ColumnLike, price: ColumnLike) -> Column:
    """Compute the cost of ``kwh`` (given to 2 decimal places), rounded to the cent.

    The price is split into integer and fractional parts to keep both products exact.
    """
    kwh = column(kwh).try_cast("decimal(20,2)")
    price = to_decimal_price(price)
    fraction = (price % 1).cast("decimal(17,17)")
    return kwh * (price - fraction).cast("decimal(16,0)") + F.round(kwh * fraction, 2)
