"""People whose names are almost the same."""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portcullis.functions.text import name_key
from portcullis.operators.dimensions import people_current

#: Letters of the longer name for each edit that two similar names may differ by.
LETTERS_PER_EDIT = 5


@lru_cache(maxsize=4096)
def _own_parts(length: int) -> list[tuple[str, int, int]]:
    """Label, start and end of the parts of a name, one more than it may have edits."""
    parts = length // LETTERS_PER_EDIT + 1
    cuts = [length * k // parts for k in range(parts + 1)]
    return [(f"{length}.{k}.", cuts[k], cuts[k + 1]) for k in range(parts)]


@lru_cache(maxsize=4096)
def _foreign_parts(length: int) -> list[tuple[str, int, int]]:
    """Where a name of this length may hold an unchanged part of a similar name that is as long or longer."""
    found, longer = [], length
    while longer - length <= longer // LETTERS_PER_EDIT:
        edits, missing = longer // LETTERS_PER_EDIT, longer - length
        for label, start, end in _own_parts(longer):
            for shift in range(-edits, edits + 1):
                if abs(shift) + abs(missing + shift) <= edits and start + shift >= 0 and end + shift <= length:
                    found.append((label, start + shift, end + shift))
        longer += 1
    return found


@F.pandas_udf(T.ArrayType(T.StringType()))
def _own(names: pd.Series) -> pd.Series:
    return names.map(lambda name: [label + name[start:end] for label, start, end in _own_parts(len(name))])


@F.pandas_udf(T.ArrayType(T.StringType()))
def _foreign(names: pd.Series) -> pd.Series:
    return names.map(lambda name: list({label + name[start:end] for label, start, end in _foreign_parts(len(name))}))


def similar_names(names: DataFrame) -> DataFrame:
    """Pairs of different names within one edit for every five letters of the longer: ``one`` < ``other``, ``edits``.

    ``names`` has a column ``name`` of distinct values; nulls are left out.
    An edit inserts, removes or replaces one character.  A name cut into one
    part more than it may have edits keeps a part unchanged in every similar
    name, so names meet in an equi-join on (length, part, letters), and only
    those that meet are compared, each where it meets: only similar pairs are
    shuffled again.
    """
    names = names.where(F.length("name") > 0)
    held = names.select(F.col("name").alias("longer"), F.explode(_own("name")).alias("part"))
    sought = names.select(F.col("name").alias("shorter"), F.explode(_foreign("name")).alias("part"))
    allowed = F.floor(F.length("longer") / LETTERS_PER_EDIT).cast("int")
    # A name has dozens of parts, which size estimates do not see: without the hint they would be broadcast.
    return (held.hint("merge").join(sought, "part").where("length(longer) > length(shorter) or longer > shorter")
            .withColumn("edits", F.call_function("levenshtein", "longer", "shorter", allowed)).where("edits >= 0")
            .select(F.least("longer", "shorter").alias("one"), F.greatest("longer", "shorter").alias("other"), "edits").distinct())


def similar_name_pairs(people: DataFrame) -> DataFrame:
    """Probable double registrations: one row per two people with similar, but not equal, names.

    Each person's latest name counts, without regard to case, padding, control
    characters and full-width letters.  People without a name are in no pair.
    """
    named = people_current(people).select("person_id", name_key("full_name").alias("name"))
    pairs = similar_names(named.select("name").distinct())
    one, other = (named.select(F.col("person_id").alias(f"{side}_id"), F.col("name").alias(side)) for side in ("one", "other"))
    both = pairs.hint("merge").join(one, "one").hint("merge").join(other, "other")
    first = F.col("one_id") < F.col("other_id")
    return both.select(F.least("one_id", "other_id").alias("person_a"), F.greatest("one_id", "other_id").alias("person_b"),
                       F.when(first, F.col("one")).otherwise(F.col("other")).alias("name_a"),
                       F.when(first, F.col("other")).otherwise(F.col("one")).alias("name_b"), "edits")
