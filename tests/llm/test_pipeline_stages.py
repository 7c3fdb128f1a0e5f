"""Stages of the corpus pipeline on small tables; all texts are made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline


def words(seed: int, stem: str, size: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join(f"{stem}{draw.randrange(200)}" for _ in range(size))


def test_bad_texts_leave_though_no_judged_one_is_left(spark, scratch):
    texts = [(k, words(k, "bad" if k % 4 == 0 else "good"), k % 4 != 0) for k in range(800)]
    spark.createDataFrame([t[:2] for t in texts], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(k, int(good)) for k, _, good in texts if k < 400], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    # An earlier stage has removed every text that is judged bad.
    docs = spark.createDataFrame([t for t in texts if t[2] or t[0] >= 400], "doc_id long, text string, good boolean")
    kept = corpus_pipeline.resemble_target(spark, docs, scratch)
    assert kept.columns == docs.columns
    good = kept.where("good").count()
    bad = kept.count() - good
    assert good >= 0.97 * 600 and bad <= 0.4 * 100


def test_an_id_keeps_its_text_without_a_copy(spark):
    first, second, third = words(1, "a"), words(2, "b"), words(3, "c")
    rows = [(1, first), (5, first), (5, second), (5, second), (7, third), (None, third), (8, ""), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()}
    assert kept == {(1, first), (5, second), (None, third), (8, ""), (9, None)}
    plain = docs.where("doc_id in (1, 7)").union(spark.createDataFrame([(9, first + " more")], docs.schema))
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, plain, "").collect()) == [1, 7]
