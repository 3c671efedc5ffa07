"""Keyed event logs and changelogs on Spark.

The package turns raw record logs (``seq, ts, key, value``) into typed events,
latest-value tables with deletes, retracting aggregates, windowed counts and
running balances.  Every job is a DataFrame transformation that Spark plans,
partitions and shuffles; the same building blocks drive Structured Streaming
queries for the continuously updated forms.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
