"""Text cleaning that Spark has no built-in for, as vectorised pandas UDFs."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

_CONTROL = re.compile(r"[\x00-\x1f\x7f-\x9f\ud800-\udfff]")
# Characters that make spreadsheet software treat a cell as a formula.
FORMULA_PREFIXES = "=+-@"


def _sanitize(name: str | None) -> str:
    text, before = name or "", None
    while text != before:
        before = text
        text = _CONTROL.sub("", unicodedata.normalize("NFKC", text)).lstrip(FORMULA_PREFIXES).strip()
    return text


def _name_key(name: str | None) -> str | None:
    if name is None:
        return None
    text = unicodedata.normalize("NFKC", name)
    text = "".join(ch for ch in text if unicodedata.category(ch) != "Cc")
    return " ".join(text.lower().split())


@F.pandas_udf(T.StringType())
def sanitize_name(names: pd.Series) -> pd.Series:
    """NFKC, no control or surrogate characters, no leading formula signs, trimmed; repeated until nothing changes."""
    return names.map(lambda v: _sanitize(None if pd.isna(v) else v))


@F.pandas_udf(T.StringType())
def name_key(names: pd.Series) -> pd.Series:
    """Matching key of a name: NFKC, no control characters, lower case, single spaces."""
    return names.map(lambda v: _name_key(None if pd.isna(v) else v))


@F.pandas_udf(T.StringType())
def nfkc(texts: pd.Series) -> pd.Series:
    return texts.map(lambda v: None if pd.isna(v) else unicodedata.normalize("NFKC", v))
