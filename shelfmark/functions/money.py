"""Fines as exact decimals."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

FINE_TYPE = "decimal(18,2)"
DEFAULT_RATE = Decimal("0.50")


def fine(days: Column, rate: Decimal = DEFAULT_RATE) -> Column:
    """days x rate, exact; NULL days give NULL."""
    return (days.cast("decimal(12,0)") * F.lit(Decimal(rate))).cast(FINE_TYPE)


def currency_label(amount: Column, symbol: str = "$") -> Column:
    """An amount as display text with a currency sign, e.g. '$12.50'; NULL stays NULL."""
    return F.concat(F.lit(symbol), amount.cast(FINE_TYPE).cast("string"))
