"""What a job does with a record it cannot read."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def readable(reason: Column, on_error: str = "quarantine") -> Column:
    """True where ``reason``, the record's fault, is NULL.

    For other records the result is false, so that a filter leaves them to the
    quarantine; with ``on_error="fail"`` they raise an error that names ``seq``.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError(f"on_error is 'quarantine' or 'fail', not {on_error!r}")
    if on_error == "quarantine":
        return reason.isNull()
    fault = F.concat(F.lit("unreadable record at seq "), F.col("seq").cast("string"), F.lit(": "), reason)
    return F.when(reason.isNull(), F.lit(True)).otherwise(F.raise_error(fault).cast("boolean"))
