"""Quality and dimension jobs."""

from __future__ import annotations

import unicodedata

import pytest

from portcullis.functions.text import _name_key, _sanitize
from portcullis.operators.quality import column_profile
from portcullis.plans import quality as P
from tests.oracle import assert_same, duck

CASES = [
    (P.data_quality_report, P.DATA_QUALITY_REPORT_SQL),
    (P.event_validation_issues, P.EVENT_VALIDATION_ISSUES_SQL),
    (P.event_fingerprints, P.EVENT_FINGERPRINTS_SQL),
    (P.event_quarantine, P.EVENT_QUARANTINE_SQL),
    (P.people_current, P.PEOPLE_CURRENT_SQL),
    (P.door_entry_exit_flags, P.DOOR_ENTRY_EXIT_FLAGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), duck(sf_dir), sql, rel=1e-9, abs_=1e-12)


def test_column_profile_counts(spark, sf_dir):
    con = duck(sf_dir)
    rows = {r.column_name: r for r in P.column_profile(spark, sf_dir).collect()}
    assert len(rows) == 13
    for name, r in rows.items():
        nulls, distinct = con.execute(
            f"SELECT count(*) FILTER (WHERE {name} IS NULL), count(DISTINCT {name}) FROM access_log").fetchone()
        assert (r.null_count, r.distinct_count) == (nulls, distinct), name
    top = con.execute("SELECT access_result FROM access_log WHERE access_result IS NOT NULL GROUP BY 1 "
                      "ORDER BY count(*) DESC, access_result LIMIT 10").fetchall()
    assert rows["access_result"].top_values == [t[0] for t in top]
    assert rows["door_held_open_time"].top_values is None and rows["door_held_open_time"].max is not None
    assert rows["ts"].data_type == "timestamp"


def test_column_profile_of_odd_values(spark):
    rows = spark.createDataFrame([("b", None, 0.0, None), ("b", True, -0.0, None), ("a", True, float("nan"), None),
                                  (None, False, float("nan"), None), ("", None, None, None), ("c", None, 2.5, None)],
                                 "text string, flag boolean, number double, nothing string")
    got = {r.column_name: tuple(r)[1:4] + (r.min, r.top_values) for r in column_profile(rows, top_k=3).collect()}
    assert got == {"text": ("string", 1, 4, None, ["b", "", "a"]), "flag": ("boolean", 3, 2, None, ["true", "false"]),
                   "number": ("double", 1, 4, 0.0, None), "nothing": ("string", 6, 0, None, [])}
    assert column_profile(rows.limit(0)).collect() == []


def test_column_profile_counts_each_column_once_and_apart(spark, sf_dir):
    """Counted together, the values of all columns would have to fit into a task's memory at once."""
    profile = P.column_profile(spark, sf_dir)
    profile.collect()
    plan = profile._jdf.queryExecution().executedPlan().toString()
    assert "Generate explode" not in plan and plan.count("ReusedExchange") >= 11


def test_sanitize_cases():
    # Made-up names for the test: formula prefix, control characters, full-width letters.
    assert _sanitize("=HYPERLINK(x)") == "HYPERLINK(x)"
    assert _sanitize("  Ｊｏｈｎ\x07 Smith ") == "John Smith"
    assert _sanitize(None) == ""
    assert _name_key("  ＪＯＨＮ   smith\x01") == "john smith"
    for raw in ["=+-@x", " ａ\u0000b ", "é"]:
        once = _sanitize(raw)
        assert unicodedata.is_normalized("NFKC", once)


def test_name_sanitization_rows(spark, sf_dir):
    out = P.name_sanitization(spark, sf_dir)
    people = duck(sf_dir).execute("SELECT count(*) FROM people").fetchone()[0]
    rows = out.collect()
    assert len(rows) == people
    assert all(not r.clean_name.startswith(("=", "+", "-", "@")) or r.clean_name != r.clean_name.strip()
               for r in rows)


def test_entity_resolution_members_sorted(spark, sf_dir):
    for r in P.entity_resolution(spark, sf_dir).collect():
        assert r.members == sorted(r.members) and r.canonical_id == r.members[0]
        assert r.confidence == pytest.approx(min(1.0, 0.8 + 0.1 * (len(r.members) - 1)))


def test_door_floor_inference_agrees_with_floor_column(spark, sf_dir):
    from pyspark.sql import functions as F

    from portcullis.plans.load import table
    inferred = P.door_attribute_inference(spark, sf_dir).withColumnRenamed("floor", "inferred")
    doors = table(spark, sf_dir, "doors").select("door_id", "floor")
    truth = (F.when(F.upper(F.trim("floor")).startswith("B"), -F.regexp_extract("floor", r"(\d+)", 1).cast("int"))
             .when(F.upper(F.trim("floor")) == "G", 0).otherwise(F.col("floor").cast("int")))
    rows = (inferred.join(doors, "door_id").withColumn("truth", truth)
            .where(F.col("truth").isNotNull() & F.col("inferred").isNotNull()))
    share, n = rows.agg(F.avg((F.col("truth") == F.col("inferred")).cast("double")), F.count("*")).first()
    assert n > 500 and share >= 0.95
    levels = [r.security_level for r in inferred.select("security_level").collect()]
    assert all(1 <= v <= 10 for v in levels)
