"""Scores for Unicode tricks in names and texts."""

from __future__ import annotations

import re
import sys
import unicodedata
from functools import cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters that have no place in names or prose, 25 points for each set found.
HIDDEN_CHARACTERS = {
    "direction overrides": r"\u202a-\u202e",
    "direction isolates": r"\u2066-\u2069",
    "internal noncharacters": r"\ufdd0-\ufdef",
    "final noncharacters": r"\ufffe-\uffff",
    "control characters": r"\x00-\x08\x0b\x0c\x0e-\x1f",
    "delete and further controls": r"\x7f-\x9f",
}
# Scripts: basic Latin, extended Latin, Cyrillic, Hebrew, Arabic, Chinese characters.
SCRIPTS = (r"\x20-\x7f", r"\x80-\u024f", r"\u0400-\u04ff", r"\u0590-\u05ff", r"\u0600-\u06ff", r"\u4e00-\u9fff")
LEVELS = ((70, "critical"), (50, "malicious"), (25, "suspicious"))

_HIDDEN = [re.compile(f"[{chars}]") for chars in HIDDEN_CHARACTERS.values()]
_SCRIPTS = [re.compile(rf"(?![\s\d])[{chars}]") for chars in SCRIPTS]


@cache
def _invisible() -> re.Pattern:
    """All characters of the categories C (other) and Z (separators) but the plain space."""
    codes = [c for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c))[0] in "CZ" and c != 32]
    starts = [c for c, before in zip(codes, [-2, *codes]) if c != before + 1]
    ends = [c for c, after in zip(codes, [*codes[1:], -2]) if after != c + 1]
    return re.compile("[" + "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in zip(starts, ends)) + "]")


def _forms(text: str) -> int:
    return 1 if text.isascii() else len({unicodedata.normalize(form, text) for form in ("NFC", "NFD", "NFKC", "NFKD")})


def score_text(text: str | None) -> int:
    """Points for hidden characters, mixed scripts, many invisible characters and unstable normal forms."""
    if not text:
        return 0
    score = 25 * sum(bool(pattern.search(text)) for pattern in _HIDDEN)
    score += 15 * (not text.isascii() and sum(bool(pattern.search(text)) for pattern in _SCRIPTS) > 2)
    score += 20 * (10 * len(_invisible().findall(text)) > len(text))
    return score + 40 * (_forms(text) > 2)


@F.pandas_udf(T.IntegerType())
def threat_score(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: score_text(None if pd.isna(text) else text)).astype("int32")


def threat_level(score: Column) -> Column:
    level = F.lit("safe")
    for least, name in reversed(LEVELS):
        level = F.when(score >= least, name).otherwise(level)
    return level
