"""License mentions in texts, by ordered signature rules.

A text is reduced to lower-case words joined by single spaces.  Keywords decide
which rules look at it at all.  Rules run in order of priority; a detection that lies
within the interval of an earlier one is suppressed, so "GNU Lesser General
Public License" isn't also reported as the General Public License.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are runs of ASCII letters, digits and non-ASCII characters, in lower case.
_TO_WORDS = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else b + 32 if 65 <= b <= 90 else 32
                  for b in range(256))

# Phrases that always count, wherever their words stand in a row.
PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}

# Label: (pattern of the name in words, SPDX identifier in words, keywords of which a name has one).
# `V?` stands for an optional "version" or "v".
NAMES = {
    "agpl": (r"gnu affero general public licen[sc]e(?: V? ?[0-9]+(?: [0-9]+)?)?", r"agpl [0-9] 0(?: or later| only)?", ("gnu affero general public li",)),
    "lgpl": (r"(?:gnu )?(?:lesser|library) general public licen[sc]e(?: V? ?[0-9]+(?: [0-9]+)?)?", r"lgpl [0-9] [0-9](?: or later| only)?", ("lesser", "library general")),
    "gpl": (r"(?:gnu )?general public licen[sc]e(?: V? ?[0-9]+(?: [0-9]+)?)?", r"gpl [0-9] 0(?: or later| only)?", ("general public li",)),
    "gfdl": (r"gnu free documentation licen[sc]e(?: V? ?[0-9]+(?: [0-9]+)?)?", r"gfdl 1 [1-3](?: or later| only)?", ("gnu free documentation li",)),
    "apache": (r"apache (?:software )?licen[sc]e(?: V? ?[0-9]+(?: [0-9]+)?)?", r"apache [12] [01]", ("apache",)),
    "mit": (r"(?:mit|expat|x11) licen[sc]e", r"mit(?: 0)?", ("mit li", "expat li", "x11 li")),
    "bsd-2-clause": (r"(?:simplified|2 clause|two clause|freebsd) bsd licen[sc]e", r"bsd 2 clause", ("bsd li",)),
    "bsd-3-clause": (r"(?:modified|new|revised|3 clause|three clause) bsd licen[sc]e", r"bsd 3 clause", ("bsd li",)),
    "bsd-4-clause": (r"(?:original|4 clause|four clause) bsd licen[sc]e", r"bsd 4 clause", ("bsd li",)),
    "bsd": (r"(?:berkeley software distribution|bsd(?: style)?) licen[sc]e", r"0bsd", ("berkeley", "bsd")),
    "isc": (r"isc licen[sc]e", r"isc", ("isc li",)),
    "zlib": (r"zlib(?: libpng)? licen[sc]e", r"zlib", ("zlib",)),
    "libpng": (r"(?:png reference library|libpng) licen[sc]e", r"libpng(?: 2 0)?", ("png",)),
    "mpl": (r"mozilla public licen[sc]e(?: V? ?[0-9]+(?: [0-9]+)?)?", r"mpl [12] [01]", ("mozilla public li",)),
    "epl": (r"eclipse public licen[sc]e(?: V? ?[0-9]+(?: [0-9]+)?)?", r"epl [12] 0", ("eclipse public li",)),
    "edl": (r"eclipse distribution licen[sc]e(?: V? ?[0-9]+(?: [0-9]+)?)?", r"edl 1 0", ("eclipse distribution li",)),
    "cpl": (r"common public licen[sc]e(?: V? ?[0-9]+(?: [0-9]+)?)?", r"cpl 1 0", ("common public li",)),
    "cddl": (r"common development and distribution licen[sc]e(?: V? ?[0-9]+(?: [0-9]+)?)?", r"cddl 1 [01]", ("common development and distribution li",)),
    "cpal": (r"common public attribution licen[sc]e(?: V? ?[0-9]+(?: [0-9]+)?)?", r"cpal 1 0", ("common public attribution li",)),
    "eupl": (r"european union public licen[sc]e(?: V? ?[0-9]+(?: [0-9]+)?)?", r"eupl 1 [0-2]", ("european union public li",)),
    "cecill": (r"cecill(?: [abc])?(?: free software)? licen[sc]e", r"cecill(?: [0-9abc]){1,2}", ("cecill",)),
    "artistic": (r"artistic licen[sc]e(?: V? ?[0-9]+(?: [0-9]+)?)?", r"artistic [12] 0", ("artistic li",)),
    "boost": (r"boost software licen[sc]e(?: V? ?[0-9]+(?: [0-9]+)?)?", r"bsl 1 0", ("boost software li",)),
    "busl": (r"business source licen[sc]e(?: V? ?[0-9]+(?: [0-9]+)?)?", r"busl 1 1", ("business source li",)),
    "elastic": (r"elastic licen[sc]e(?: V? ?[0-9]+(?: [0-9]+)?)?", r"elastic 2 0", ("elastic li",)),
    "sspl": (r"server side public licen[sc]e(?: V? ?[0-9]+(?: [0-9]+)?)?", r"sspl 1 0", ("server side public li",)),
    "python": (r"(?:python software foundation|psf|python) licen[sc]e(?: agreement)?", r"(?:psf|python) 2 0(?: 1)?", ("python", "psf")),
    "php": (r"php licen[sc]e(?: V? ?[0-9]+(?: [0-9]+)?)?", r"php 3 0(?:1)?", ("php li",)),
    "ruby": (r"ruby(?: s)? licen[sc]e", r"ruby", ("ruby",)),
    "openssl": (r"openssl(?: ssleay)? licen[sc]e", r"openssl", ("openssl",)),
    "postgresql": (r"postgresql licen[sc]e", r"postgresql", ("postgresql li",)),
    "ncsa": (r"(?:university of illinois|ncsa) (?:ncsa )?open source licen[sc]e", r"ncsa", ("open source li",)),
    "upl": (r"universal permissive licen[sc]e(?: V? ?[0-9]+(?: [0-9]+)?)?", r"upl 1 0", ("universal permissive li",)),
    "ms-pl": (r"microsoft public licen[sc]e", r"ms pl", ("microsoft public li",)),
    "ms-rl": (r"microsoft reciprocal licen[sc]e", r"ms rl", ("microsoft reciprocal li",)),
    "osl": (r"open software licen[sc]e(?: V? ?[0-9]+(?: [0-9]+)?)?", r"osl [1-3] [0-2]", ("open software li",)),
    "afl": (r"academic free licen[sc]e(?: V? ?[0-9]+(?: [0-9]+)?)?", r"afl [1-3] [0-2]", ("academic free li",)),
    "qpl": (r"q public licen[sc]e(?: V? ?[0-9]+(?: [0-9]+)?)?", r"qpl 1 0", ("q public li",)),
    "ofl": (r"(?:sil )?open font licen[sc]e(?: V? ?[0-9]+(?: [0-9]+)?)?", r"ofl 1 [01]", ("open font li",)),
    "odbl": (r"open database licen[sc]e(?: V? ?[0-9]+(?: [0-9]+)?)?", r"odbl 1 0", ("open database li",)),
    "odc-by": (r"open data commons attribution licen[sc]e", r"odc by 1 0", ("open data commons attribution li",)),
    "pddl": (r"public domain dedication and licen[sc]e", r"pddl 1 0", ("public domain dedication and li",)),
    "wtfpl": (r"do what the (?:fuck|f ck) you want to public licen[sc]e", r"wtfpl", ("do what the",)),
    "unlicense": (r"the unlicense|released into the public domain", r"unlicense", ("the unlicense", "public domain")),
    "cc-by-nc-nd": (r"creative commons attribution non ?commercial no ?deriv[a-z]*(?: [0-9] 0)?", r"cc by nc nd [1-4] [05]", ("creative commons",)),
    "cc-by-nc-sa": (r"creative commons attribution non ?commercial share ?alike(?: [0-9] 0)?", r"cc by nc sa [1-4] [05]", ("creative commons",)),
    "cc-by-nc": (r"creative commons attribution non ?commercial(?: [0-9] 0)?", r"cc by nc [1-4] [05]", ("creative commons",)),
    "cc-by-nd": (r"creative commons attribution no ?deriv[a-z]*(?: [0-9] 0)?", r"cc by nd [1-4] [05]", ("creative commons",)),
    "cc-by-sa": (r"creative commons attribution share ?alike(?: [0-9] 0)?", r"cc by sa [1-4] [05]", ("creative commons",)),
    "cc-by": (r"creative commons attribution(?: [0-9] 0)?(?: international)?(?: licen[sc]e)?", r"cc by [1-4] [05]", ("creative commons",)),
    "cc0": (r"(?:creative commons|cc0) (?:zero|1 0 universal)", r"cc0 1 0", ("cc0", "creative commons")),
}

# Passages of license texts, a label each.
PASSAGES = {
    "mit": r"permission is hereby granted free of charge to any person obtaining a copy of this software",
    "isc": r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "bsd": r"redistribution and use in source and binary forms with or without modification are permitted",
    "apache": r"unless required by applicable law or agreed to in writing software distributed under the license",
    "gpl": r"this program is free software you can redistribute it and or modify it under the terms of the gnu",
    "mpl": r"this source code form is subject to the terms of the mozilla public license",
    "zlib": r"this software is provided as is without any express or implied warranty in no event will the authors",
    "boost": r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation",
}

# Identifiers that also name a school, a program or a language: "under MIT" alone doesn't tell, "licensed under MIT" does.
OTHER_SENSES = {"mit", "isc", "zlib", "libpng", "python", "php", "ruby", "openssl", "postgresql", "ncsa"}

# How a name is used, with the confidence it gives: (words before the name, score).
# `ID` is the identifier, `NAME` the long name, `EITHER` one of them and `CLEAR` too, but for `OTHER_SENSES`.
USES = (
    ("spdx license identifier ID", 1.0),
    ("(?:licensed|released|distributed|published|available|provided) under (?:the )?(?:terms of )?(?:the )?EITHER", 0.95),
    ("(?:subject to|governed by|covered by|under) (?:the )?(?:terms of )?(?:the )?CLEAR", 0.85),
    ("(?:opensource org|spdx org) licenses ID", 0.85),
    ("NAME", 0.6),
)
KEYWORDS = (b"license", b"licence", b"licensed", b"creative commons", b"permission", b"redistribution",
            b"public domain", b"cc0", b"free software", b"source code form", b"software is provided",
            b" under ", b" subject to ", b" governed by ", b" covered by ")


@dataclass(frozen=True)
class Rule:
    label: str
    pattern: re.Pattern
    keywords: tuple[bytes, ...]
    score: float


@cache
def signature_rules() -> tuple[Rule, ...]:
    """All rules in order of priority: license passages, then uses of names from the most to the least telling."""
    rules = [Rule(label, re.compile(rf" {text}(?= )".encode()), (b"permi", b"redis", b"required", b"free software",
                                                                b"source code form", b"as is"), 1.0)
             for label, text in PASSAGES.items()]
    for use, score in USES:
        kind = re.search("[A-Z]+$", use)[0]
        for label, (name, spdx, own) in NAMES.items():
            keywords = (b"spdx", b"licenses") if kind == "ID" else tuple(k.encode() for k in own)
            words = spdx if kind == "ID" else name
            if kind == "EITHER" or kind == "CLEAR" and label not in OTHER_SENSES:
                words = f"{name}|{spdx}"
                if head := re.match("[a-z0-9 ]*", spdx)[0].strip():  # otherwise the name's keywords cover it
                    keywords += (f" {head}".encode(),)
            words = words.replace("V?", "(?:version|v)?")
            rules.append(Rule(label, re.compile(f" {use.removesuffix(kind)}(?:{words})(?= )".encode()), keywords, score))
    return tuple(rules)


def detections(words: bytes) -> list[tuple[int, int, str, float]]:
    """Detections left after suppression, ``words`` being joined by and set in single spaces."""
    if not any(k in words for k in KEYWORDS):
        return []
    present: dict[bytes, bool] = {}
    kept: list[tuple[int, int, str, float]] = []
    starts: list[int] = []   # of the kept intervals, in order
    reach: list[int] = []    # the furthest end of the intervals up to each start
    for rule in signature_rules():
        for k in rule.keywords:
            if k not in present:
                present[k] = k in words
        if any(present[k] for k in rule.keywords):
            new = []  # matches of one rule don't overlap, so only earlier rules suppress them
            for m in rule.pattern.finditer(words):
                before = bisect_right(starts, m.start())
                if not before or reach[before - 1] < m.end():
                    new.append((m.start(), m.end(), rule.label, rule.score))
            if new:
                kept = sorted(kept + new)
                starts = [a for a, *_ in kept]
                reach = list(accumulate((b for _, b, *_ in kept), max))
    return kept


def scan(text: str | None) -> tuple:
    """The fields of ``RESULT`` for one text."""
    split = (text or "").encode().translate(_TO_WORDS).split()
    words = b" " + b" ".join(split) + b" "
    places, base = [], set()
    for label, phrase in PHRASES.items():
        wanted = f" {phrase} ".encode()
        at = words.find(wanted)
        while at >= 0:
            places.append(at)
            base.add(label)
            at = words.find(wanted, at + 1)
    found = detections(words)
    labels = base | {label for _, _, label, _ in found}
    spaces = np.flatnonzero(np.frombuffer(words, np.uint8) == 32) if places or found else None
    word_at = lambda at: int(np.searchsorted(spaces, at))
    return (len(split), len(places), word_at(min(places)) if places else None, word_at(max(places)) if places else None,
            ",".join(sorted(base)), ",".join(sorted(labels)), max([0.9 * bool(base), *(s for *_, s in found)]),
            [(word_at(a), label, score) for a, _, label, score in found])


RESULT = {"n_words": "LONG", "n_base": "LONG", "first_word": "LONG", "last_word": "LONG", "base_labels": "STRING",
          "labels": "STRING", "score": "DOUBLE", "detections": "ARRAY<STRUCT<word: LONG, label: STRING, score: DOUBLE>>"}


def license_mentions(text: Column | str) -> Column:
    """A struct of ``RESULT`` per text; NULL counts as empty and has no mentions.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` are about ``PHRASES`` alone.
    """
    names = list(RESULT)

    @F.pandas_udf(", ".join(f"{k} {v}" for k, v in RESULT.items()))
    def mentions(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out = pd.DataFrame([scan(t) for t in texts], columns=names)
            yield out.astype({"first_word": "Int64", "last_word": "Int64"})

    return mentions(text)
