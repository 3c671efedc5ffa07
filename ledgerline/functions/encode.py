"""Wire encodings for published records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def long_to_bytes(n: Column) -> Column:
    """A 64-bit integer as 8 bytes, big-endian two's complement."""
    return F.unhex(F.lpad(F.hex(n.cast("bigint")), 16, "0"))


def bytes_to_long(b: Column) -> Column:
    """Inverse of ``long_to_bytes`` (a negative target base reads the value as signed)."""
    return F.conv(F.hex(b), 16, -10).cast("bigint")
