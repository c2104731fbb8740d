"""Exact integer arithmetic for bar measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Summed notional is kept as a 38-digit decimal so that it never overflows a long.
NOTIONAL_TYPE = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(numerator: Column | str, denominator: Column | str) -> Column:
    """Python-style floor division ``a // b`` for a positive divisor; NULL when ``b`` is 0 or NULL.

    Spark's ``div`` truncates toward zero, so the remainder is taken with ``pmod``
    first; this stays exact for decimals and longs alike.
    """
    a = _col(numerator).cast(NOTIONAL_TYPE)
    b = F.nullif(_col(denominator), F.lit(0)).cast(NOTIONAL_TYPE)
    return ((a - F.pmod(a, b)) / b).cast("long")


def notional(price: Column | str, qty: Column | str) -> Column:
    """Exact price times quantity, NULL when either is unknown."""
    return _col(price).cast("decimal(19,0)") * _col(qty).cast("decimal(19,0)")
