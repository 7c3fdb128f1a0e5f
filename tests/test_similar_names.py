"""Similar names against a comparison of all pairs."""

from __future__ import annotations

import random
from datetime import datetime
from itertools import combinations

from portcullis.functions.text import _name_key
from portcullis.operators.similar_names import similar_name_pairs, similar_names
from portcullis.plans import quality


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def all_pairs(names) -> set:
    found = set()
    for a, b in combinations(sorted(names), 2):
        if abs(len(a) - len(b)) * 5 <= max(len(a), len(b)) and (n := edits(a, b)) * 5 <= max(len(a), len(b)):
            found.add((a, b, n))
    return found


def test_similar_names_match_all_pairs(spark):
    draw, names = random.Random(5), {"", "a", "ab", "abcd", "abcde", "bcde", "xbcde", "山田太郎です", "山田次郎です", "🙂abcd", "🙃abcd"}
    for _ in range(60):  # invented names and misspellings of them, the first letter included
        name = [draw.choice("abcé ") for _ in range(draw.randrange(4, 32))]
        names.add("".join(name))
        for _ in range(4):
            changed = list(name)
            for _ in range(draw.randrange(1, 2 + len(name) // 5)):
                at = draw.randrange(len(changed))
                changed[at:at + draw.randrange(2)] = draw.choice(["", "x", "a", "é"])
            names.add("".join(changed))
    found = similar_names(spark.createDataFrame([(n,) for n in [*names, None]], "name string")).collect()
    assert len(found) == len(set(found))
    assert {tuple(sorted((r.one, r.other))) + (r.edits,) for r in found} == all_pairs(names)


def test_people_with_similar_names(spark, sf_dir):
    people = spark.read.parquet(f"{sf_dir}/people.parquet")
    last = people.orderBy("updated_at").limit(1)
    rows = [("P9", "Ｊane  Miller"), ("P1", "jane miler"), ("P2", "JANE MILLER"), ("P3", None), ("P4", ""), ("P5", "Xane Miller")]
    made_up = spark.createDataFrame([(*r, datetime(2025, 1, 1)) for r in rows], "person_id string, full_name string, updated_at timestamp")
    few = last.limit(0).unionByName(made_up, allowMissingColumns=True)
    found = {(r.person_a, r.person_b, r.name_a, r.name_b, r.edits) for r in similar_name_pairs(few).collect()}
    assert found == {("P1", "P9", "jane miler", "jane miller", 1), ("P1", "P2", "jane miler", "jane miller", 1), ("P1", "P5", "jane miler", "xane miller", 2),
                     ("P2", "P5", "jane miller", "xane miller", 1), ("P5", "P9", "xane miller", "jane miller", 1)}
    assert similar_name_pairs(people.limit(0)).count() == 0

    names = {_name_key(r.full_name) for r in quality.people_current(spark, sf_dir).collect()} - {None}
    assert {tuple(sorted((r.name_a, r.name_b))) + (r.edits,) for r in quality.similar_name_pairs(spark, sf_dir).collect()} == all_pairs(names)


def test_name_parts_are_never_broadcast(spark, sf_dir):
    """A small table of people has many parts of names, too many for one process to hold."""
    plan = quality.similar_name_pairs(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
