"""Text helpers for line-oriented payloads, all JVM-side Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_text(text: Column) -> Column:
    """Unicode full lower-casing with the final-sigma rule (JVM ``toLowerCase``).

    ``İ`` becomes ``i`` plus U+0307 and a word-final capital sigma becomes
    ``ς``, as long as executors run a non-Turkish default locale.
    """
    return F.lower(text)


def split_on_space(text: Column) -> Column:
    """Split on the single space U+0020, keeping empty tokens except trailing ones.

    ``"a  b "`` gives ``[a, "", b]``, ``" A"`` gives ``["", A]``, the empty
    line gives ``[""]`` and a line of only spaces gives no token.  Tabs,
    newlines and punctuation stay inside tokens.
    """
    return (F.when(text.rlike(r"^ +\z"), F.array().cast("array<string>"))
            .otherwise(F.split(F.regexp_replace(text, r" +\z", ""), " ")))


def delimited_field(text: Column, index: int, sep: str = ",") -> Column:
    """Field ``index`` (0-based) of a separated line, NULL when there is none.

    No quoting; fields past the last separator are ignored.  Trailing empty
    fields do not count, as in a split that drops them.
    """
    parts = F.split(F.regexp_replace(text, F.lit(f"{_quote(sep)}+\\z"), ""), _quote(sep))
    return F.get(parts, index)


def contains_and_longer(text: Column, needle: str, min_len: int) -> Column:
    """Guard: ``text`` contains ``needle`` and is longer than ``min_len`` characters."""
    return text.contains(needle) & (F.length(text) > min_len)


def _quote(sep: str) -> str:
    return "".join("\\" + c if c in r".[]{}()\*+?^$|" else c for c in sep)
