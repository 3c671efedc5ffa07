"""Number helpers: 32-bit averages and text renderings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` in 32-bit float; 0.0 when either side or the
    result is NULL, NaN or infinite (so an emptied group averages 0.0)."""
    n = numerator.cast("float")
    d = denominator.cast("float")
    q = F.try_divide(n, d).cast("float")
    bad = (q.isNull() | F.isnan(q) | (F.abs(q) == F.lit(float("inf")).cast("float"))
           | F.isnan(n) | F.isnan(d))
    return F.when(bad, F.lit(0.0).cast("float")).otherwise(q)


def exact_sum(value: Column) -> Column:
    """A 64-bit value in the type that sums are kept in: no number of records overflows it."""
    return value.cast("decimal(38,0)")


def nearest_long(value: Column | str) -> Column:
    """An exact sum as a 64-bit integer; beyond that range, the nearest one."""
    total = F.col(value) if isinstance(value, str) else value
    low, high = (F.lit(str(n)).cast("decimal(38,0)") for n in (-(1 << 63), (1 << 63) - 1))
    return F.when(total.isNotNull(), F.greatest(F.least(total, high), low)).cast("bigint")


def number_text(value: Column) -> Column:
    """Render a count, sum or average as text: integers in plain digits,
    floats as their shortest round-trip text (``3.3333333``, ``4.0``, ``1.0E7``)."""
    return value.cast("string")
