"""Favourite colours: users' choices as ``user,colour`` lines, counted per colour
by each user's latest valid choice.

A line is read when it contains a comma and is longer than three characters.
The user is the text before the first comma and the colour the text between
the first and second comma, untrimmed and case-sensitive.  Only the allowed
colours count; an invalid colour is dropped and leaves the user's earlier
choice in place.  Lines that pass the guard but have nothing but commas after
the first one carry no colour field and are quarantined, as are null lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.checks import readable
from ledgerline.functions.text import contains_and_longer
from ledgerline.operators.changelog import latest_per_key, live_value_counts, signed_deltas
from ledgerline.operators.keyed_scan import SeqBlocks, running_totals
from ledgerline.session import store_table
from ledgerline.sources.logs import read_log

TABLE = "colour_lines"
# The colours a choice may name, exactly as written.
VALID_COLOURS = ["red", "green", "blue"]


def _guarded(lines: DataFrame) -> DataFrame:
    value = F.col("value")
    return lines.filter(value.isNotNull() & contains_and_longer(value, ",", 3))


def _no_colour_field(value):
    # Everything after the first comma is commas or nothing.
    return value.rlike(r"^[^,]*,,*\z")


def _fault(value):
    return (F.when(value.isNull(), F.lit("null line"))
            .when(contains_and_longer(value, ",", 3) & _no_colour_field(value), F.lit("no colour field")))


def parse_choices(lines: DataFrame, colours: list[str] | None = None, on_error: str = "quarantine") -> DataFrame:
    """Valid choices: ``seq, user, colour`` for lines naming an allowed colour.

    Lines that ``rejected_lines`` reports are left out, or raise an error with ``on_error="fail"``.
    """
    value = F.col("value")
    if on_error != "quarantine":
        lines = lines.filter(readable(_fault(value), on_error))
    parsed = _guarded(lines).filter(~_no_colour_field(value)).select(
        "seq", F.substring_index(value, ",", 1).alias("user"), F.split_part(value, F.lit(","), F.lit(2)).alias("colour"))
    return parsed.filter(F.col("colour").isin(*(colours or VALID_COLOURS)))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Quarantine: null lines and guarded lines without a colour field."""
    return lines.select("seq", "ts", "value", _fault(F.col("value")).alias("reason")).filter(F.col("reason").isNotNull())


def current_choices(choices: DataFrame) -> DataFrame:
    """The changelog read back as a table: latest valid colour per user."""
    return latest_per_key(choices, ["user"], "seq", ["colour", "seq"]).select("user", "colour", "seq")


def counts_per_colour(choices: DataFrame) -> DataFrame:
    """Users per colour by latest valid choice; colours once chosen stay, at 0."""
    return live_value_counts(choices, ["user"], "seq", "colour").select("colour", "count")


def colour_deltas_of(choices: DataFrame, blocks: SeqBlocks) -> DataFrame:
    """Signed changes per choice: the user's previous colour -1, the new colour +1."""
    deltas = signed_deltas(choices, ["user"], "seq", blocks, {"colour": F.col("colour")}, present="colour")
    return deltas.select("seq", "sign", "user", "colour")


def colour_history(deltas: DataFrame, blocks: SeqBlocks) -> DataFrame:
    """Per-colour user count after every signed change, in (seq, sign) order.

    With three colours each colour is a hot key; the blocked scan keeps every
    window group to one block of the log.
    """
    scanned = running_totals(deltas.select("seq", "sign", "colour"), ["colour"], ["seq", "sign"], blocks,
                             sums={"count": F.col("sign")})
    return scanned.select("seq", "sign", "colour", F.col("count").cast("bigint").alias("count"))


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_log(spark, base_dir, TABLE)


def colour_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid favourite-colour choices."""
    return store_table(parse_choices(_log(spark, base_dir)), "colour-updates")


def colour_lines_rejected(spark: SparkSession, base_dir: str) -> DataFrame:
    """Colour lines that cannot be read."""
    return rejected_lines(_log(spark, base_dir))


def current_colours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current colour per user."""
    return current_choices(parse_choices(_log(spark, base_dir)))


def colour_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users per colour."""
    return counts_per_colour(parse_choices(_log(spark, base_dir)))


def colour_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Signed per-colour changes."""
    log = _log(spark, base_dir)
    return colour_deltas_of(parse_choices(log), SeqBlocks.of(log.select("seq")))


def colour_count_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-colour counts after every signed change."""
    log = _log(spark, base_dir)
    blocks = SeqBlocks.of(log.select("seq"))
    return colour_history(colour_deltas_of(parse_choices(log), blocks), blocks)
