"""Line-first cleaning: drop bad lines, then documents that lost too much text.

Each line is judged alone by rules on navigation, symbols, shouting, stuck
repetition, missing punctuation and boilerplate phrases.  Whole-document counts
(words, symbols, repeated lines and word windows) reject short and
repetitive documents first.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texts import slices

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
SEPARATORS = {b"|", b"/", b">", b"\xc2\xbb", b"\xe2\x80\xba", b"\xc2\xb7", b"\xe2\x80\xa2"}
SENTENCE_MARKS = re.compile(rb"[.,;:!?]|\xe2\x80\xa6|\xe3\x80\x82|\xef\xbc\x8c")
BOILERPLATE = re.compile(
    rb"accept (all )?cookies|cookie (policy|settings)|enable javascript|all rights reserved|terms of (use|service)"
    rb"|privacy policy|sign (in|up) (now|here|to)|subscribe (now|to our)|click here|skip to (main )?content"
    rb"|share on (facebook|twitter)|lorem ipsum", re.IGNORECASE)

RESULT = ("n_words LONG, word_chars LONG, n_symbols LONG, n_dup_lines LONG, n_repeat_words LONG, "
          "base_failed BOOLEAN, lost DOUBLE, kept BOOLEAN, clean_text STRING")


@dataclass(frozen=True)
class LineRules:
    """Thresholds; shares are of a line's words unless said otherwise."""

    min_words: int = 50            # of a document
    max_repeat_percent: int = 50   # of a document's words, in 3-word windows found twice or more
    max_separators: float = 0.2
    max_symbol_words: float = 0.3
    max_shouted: float = 0.5       # words in capitals that end in an exclamation mark
    max_stuck: float = 0.3         # words equal to the word before
    long_line: int = 40            # so many words without a punctuation mark fail
    boilerplate_words: int = 30    # longer lines are prose that mentions such a phrase
    max_lost: float = 0.3          # of a document's words


def line_fault(words: list[bytes], line: bytes, rules: LineRules) -> str | None:
    """The first rule that a line with ``words`` breaks, or None."""
    n = len(words)
    if n >= 4 and sum(w in SEPARATORS for w in words) > rules.max_separators * n:
        return "navigation"
    if n >= 4 and sum(w[-1] in b"#*$%&|<>" for w in words) > rules.max_symbol_words * n:
        return "symbols"
    if n >= 4 and sum(w.endswith(b"!") and w.upper() == w for w in words) > rules.max_shouted * n:
        return "shouting"
    if n >= 8 and sum(map(bytes.__eq__, words, words[1:])) > rules.max_stuck * n:
        return "repetition"
    if n >= rules.long_line and not SENTENCE_MARKS.search(line):
        return "punctuation"
    if n <= rules.boilerplate_words and BOILERPLATE.search(line):
        return "boilerplate"
    return None


def _repeat_words(words: list[bytes]) -> int:
    """Words covered by 3-word windows that occur twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered = bytearray(len(words))
    for i, w in enumerate(windows):
        if counts[w] > 1:
            covered[i:i + 3] = b"\1\1\1"
    return sum(covered)


def judge(text: str | None, rules: LineRules) -> tuple:
    """The fields of ``RESULT`` for one text."""
    text = text or ""
    seen: set[bytes] = set()
    words: list[bytes] = []
    kept_lines, kept_words, copies = [], 0, 0
    for line in text.encode().split(b"\n"):
        own = line.split()
        if own:
            copies += line in seen
            seen.add(line)
            words += own
        if not own or not line_fault(own, line, rules):
            kept_lines.append(line)
            kept_words += len(own)
    n, repeats = len(words), _repeat_words(words)
    failed = n < rules.min_words or 100 * repeats > rules.max_repeat_percent * n
    lost = 1 - kept_words / n if n else 0.0
    return (n, len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)), copies, repeats,
            failed, lost, not failed and lost <= rules.max_lost, b"\n".join(kept_lines).decode())


def judge_all(batches: Iterator[pd.Series], rules: LineRules) -> Iterator[pd.DataFrame]:
    """The fields of ``RESULT`` for batches of texts, a few rows at a time."""
    for texts in slices(batches):
        yield pd.DataFrame([judge(t, rules) for t in texts], columns=[f.split()[0] for f in RESULT.split(", ")])


def line_quality(text: Column | str, rules: LineRules = LineRules()) -> Column:
    """A struct of ``RESULT`` per text: counts, the verdict ``kept`` and the text without its failed lines.

    Words are runs without ASCII white space.  NULL counts as empty text,
    which is rejected; no row is dropped.
    """
    @F.pandas_udf(RESULT)
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        yield from judge_all(batches, rules)

    return judged(text)


def clean_documents(docs: DataFrame, text: str = "text", rules: LineRules = LineRules()) -> DataFrame:
    """The documents that pass, with their failed lines removed; columns stay as they are."""
    verdict = "verdict"
    while verdict in docs.columns:
        verdict += "_"
    return (docs.withColumn(verdict, line_quality(text, rules)).filter(F.col(verdict)["kept"])
            .withColumn(text, F.col(verdict)["clean_text"]).drop(verdict))
