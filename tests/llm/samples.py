"""Documents made up for the tests: copies, near copies, shared passages and odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG, row STRING, size INT"


def prose(rng: random.Random, n: int, vocabulary: int = 400) -> str:
    words = [f"w{rng.randrange(vocabulary)}" for _ in range(n)]
    return "".join(w + (".\n" if i % 9 == 8 else " ") for i, w in enumerate(words)).strip() + "."


def documents(seed: int = 1) -> list[tuple]:
    """About 120 rows; the columns ``row`` and ``size`` clash with names that operators use."""
    rng = random.Random(seed)
    base = [prose(rng, rng.randrange(20, 300)) for _ in range(40)]
    passage = prose(rng, 160)
    texts: list[str | None] = list(base)
    texts += [rng.choice(base[:5]) for _ in range(20)]                       # exact copies
    for _ in range(25):                                                      # near copies of one text
        words = base[7].split(" ")
        words[rng.randrange(len(words))] = f"x{rng.randrange(999)}"
        texts.append(" ".join(words))
    texts += [prose(rng, 40) + "\n" + passage + "\n" + prose(rng, 40) for _ in range(10)]
    texts += [None, "", "  \n\t ", "one", "one two\x85three four", "A b C d e", "a B c D E", "same " * 60,
              "naïve café 日本語 🎉 " * 20, "long" * 5000, prose(rng, 20_000), "\n\n\n", "x\r\ny\r\nz"]
    rows = [(i, t, "en", f"s{i % 4}" if i % 11 else None, len(t or ""), "r", 1) for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (5, "another text under the same id", None, "s1", 30, None, None)]
    return rows
